"""The corpus operators against plain statements of what they compute, on small made-up rows."""

import hashlib
import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionflow.llm import (
    byte_bpe, chat_format, components, decontamination, exact_dedup, language_id, ngram_join, page_text, token_planes,
    toxicity, url_reputation,
)
from mentionflow.session import scratch_path

WORDS = [f"w{i}" for i in range(400)]
ODD = [(None, "no id"), (1, None), (2, ""), (3, "  \n\t "), (4, "aaaaaaa aaa"), (5, "日本語 🙂🙂 é\x1c x"), (6, "<|endoftext|> 's"), (6, "same id"),
       (7, "one two"), (7, "one two"), (8, "z" * 3000)]


def docs(spark, rows, extra=True):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("mine") for c in ("id", "node", "kept", "score", "text_hash", "lang_pred")}) if extra else df


def texts(n, seed=0):
    """Random word texts, near and exact copies of them and short ones."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices(WORDS, k=rng.choice((1, 3, 6, 40, 90)))) for _ in range(n)]
    for _ in range(n):
        words = rng.choice(out).split()
        for _ in range(rng.choice((0, 1, 1, 2))):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out.append(" ".join(words))
    return out


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    rows = byte_bpe.encode_texts(docs(spark, ODD), file).collect()
    assert len(rows) == len(ODD)
    want = sorted((t or "").encode() for _, t in ODD)
    assert sorted(bytes(r.decoded) for r in rows) == want
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(bytes(r.decoded).decode())


@pytest.mark.parametrize("bits", [False, True])
def test_token_planes_round_trip_in_order(spark, bits):
    file, path = tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "test-planes")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    token_planes.write_tokens(docs(spark, ODD), path, file, end_id=2, by_word=True, bits=bits, block_ids=7, chunk_ids=20)
    rows = token_planes.read_tokens(spark, path).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1].tolist()
    want = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in ODD)
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want


def test_exact_copies(spark):
    rows = ODD + [(i, f"text {i % 40}") for i in range(100, 300)]
    found = exact_dedup.mark_copies(docs(spark, rows)).collect()
    best, count = {}, {}
    for i, t in rows:
        best[t or ""] = max(best.get(t or "", -1), -1 if i is None else i)
        count[t or ""] = count.get(t or "", 0) + 1
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): t for t in best}
    assert len(found) == len(rows)
    for r in found:
        text = by_hash[r.text_sha256]
        assert (r.keep_id if r.keep_id is not None else -1, r.group_size) == (best[text], count[text])
        assert r.kept == (r.doc_id == r.keep_id)
    left = exact_dedup.drop_copies(docs(spark, rows))
    assert left.columns == docs(spark, rows).columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(best)


def similar_groups(rows):
    """Components by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a, b in product(range(len(rows)), repeat=2):
        if a < b and sets[a] and sets[b] and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    ids = [min((r[0] for r, x in zip(rows, label) if x == own and r[0] is not None), default=None) for own in label]
    return sorted(((r[0] or -1, len(s), c) for r, s, c in zip(rows, sets, ids)), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_documents_equal_brute_force(spark, seed):
    rows = [*enumerate(texts(120, seed), 10), (None, "no id at all in this one"), (2, None), (3, " "), (900, "W1 w2"), (901, "w1\tW2 ")]
    found = ngram_join.linked_documents(docs(spark, rows)).collect()
    assert sorted(((r.doc_id or -1, r.n_shingles, r.component_id) for r in found), key=str) == similar_groups(rows)


def test_texts_of_one_template_are_not_paired(spark):
    # Texts of 32 words that differ in one in the middle have 23 of 28 shingles in common: too few for a link.
    words = WORDS[:32]
    rows = [(i, " ".join([*words[:15], f"name{i}", *words[16:]])) for i in range(300)]
    found = ngram_join.linked_documents(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, 28, i) for i in range(300)]
    keys = spark.range(300).select(F.lit(7).alias("shingle"), F.lit(28).alias("n"), F.lit(23).alias("rest"))
    assert ngram_join.fitting_kinds(keys, 80).count() == 0
    assert ngram_join.fitting_kinds(keys.withColumn("rest", F.lit(25)), 80).count() == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (5, 5)], "a long, b long")
    labels = {r.node: r.label for r in components.connected_components(links).collect()}
    assert labels == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_benchmark_items_equal_exact_containment(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice((3, 8, 20, 60))))) for i in range(40)] + [(99, None), (98, "")]
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.choice((5, 300))))) for i in range(60)] + [(None, None), (70, "")]
    for i in range(0, 40, 2):
        rows[i] = i, f"{rows[i][1]} {items[i][1].upper()}! {rows[i][1]}"
    def shingles(t, n):
        return {tuple(w[i:i + n]) for w in [decontamination.words_of(t)] for i in range(len(w) - n + 1)}

    want = {(d, i) for (d, text), (i, item) in product(rows, items) if (n := min(5, len(decontamination.words_of(item))))
            and len((s := shingles(item, n)) & shingles(text, n)) >= 0.8 * len(s)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs(spark, rows), benchmark, items_at_once=16)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want
    left = decontamination.drop_contaminated(docs(spark, rows), benchmark).select("doc_id").collect()
    assert {r.doc_id for r in left} == {d for d, _ in rows} - {d for d, _ in want}


@pytest.mark.parametrize("n", [5, 6, 7, 9, 13, 22])
def test_small_items_are_never_missed(n):
    rng = random.Random(n)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i in range(300)]
    search = decontamination.ItemSearch(items, 5, 24, 0.8)
    for i, item in items:
        before, after = (" ".join(rng.choices(WORDS, k=rng.randrange(100, 200))) for _ in range(2))
        assert i in {name for name, _ in search.find(f"{before} {item} {after}")}


def test_items_shorter_than_a_shingle_and_without_spaces():
    items = [("one", "Zebra!"), ("three", "not a zebra"), ("clause", "天地玄黄宇宙洪荒"), ("two", "日月"), ("none", "?!")]
    search = decontamination.ItemSearch(items, 5, 24, 0.8)
    assert search.find("This is not a ZEBRA, but a horse") == [("one", 1.0), ("three", 1.0)]
    assert search.find("not a zebra") == [("one", 1.0), ("three", 1.0)]
    assert search.find("千字文以天地玄黄宇宙洪荒日月盈昃开头") == [("clause", 1.0), ("two", 1.0)]
    assert search.find("a zebras not") == search.find("月日") == search.find("") == []


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"en": "the of and with house water this that", "de": "der die und mit haus wasser dies nicht",
             "fr": "le la et avec maison eau cette dans", "es": "el los y con casa agua esta para"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i in range(240) for lang in [rng.choice(list(words))]]
    labelled = spark.createDataFrame(rows[:160] + [(1, None, "en"), (2, "word", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(labelled)
    held = spark.createDataFrame(rows[160:] + [(900, None, "und"), (901, "12 !", "und"), (902, "", "und")], labelled.schema)
    found = language_id.predict_languages(held, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(r.lang_pred == "und" for r in found if r.doc_id >= 900) and all(0 <= r.score <= 1 for r in found)
    assert language_id.predict_languages(held, language_id.train_language_model(labelled.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)  # the insults are made up for this test
    rows = []
    for i in range(900):
        words, toxic = rng.choices([f"{a}{b}" for a in ("sto", "ren", "mal", "tir") for b in ("ing", "ed", "er", "ly")], k=60), i % 3 == 0
        for _ in range(5 * toxic):
            words[rng.randrange(60)] = rng.choice(["grobblefink", "snarkwuzzle", "blatherskite"])
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # A toxic and an ordinary text that repeat thousands of times count once each.
    copies = df.where("doc_id < 2").withColumn("doc_id", F.explode(F.sequence(F.col("doc_id") + 10_000, F.lit(20_000), F.lit(2))))
    learnt = df.where("doc_id < 600").unionByName(copies)
    model = toxicity.train_toxicity(learnt.drop("toxic"), learnt.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) >= 0.95 * len(found)
    odd = toxicity.score_toxicity(docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.train_toxicity(df.limit(0), df) is None
    assert toxicity.train_toxicity(copies, copies) is not None


def test_url_parts_rules_and_reputation(spark):
    outcomes = [("bad.com", 0)] * 60 + [("x.good.com", 1)] * 60 + [("new.com", 0), (None, 1), ("", 0), ("good.com", None)]
    reputation = url_reputation.host_reputation(spark.createDataFrame(outcomes, "host string, good int"))
    upper = {r.host: r.upper for r in reputation.collect()}
    assert upper["bad.com"] < 0.2 and upper["x.good.com"] > 0.9 and upper["bad.com"] < upper["new.com"]
    urls = ["HTTP://A.Example.ORG/es/x?q", "http://bad.com/a#b", "x://forg/", "none", None, "http://bad.com/fr/1"]
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow")]
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, fit string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, reputation, rules).collect()}
    assert found == {
        urls[0]: ("a.example.org", "/es/x", "example.org/es/", "block"), urls[1]: ("bad.com", "/a", None, "block"),
        urls[2]: ("forg", "/", None, "allow"), "none": ("", "", None, "allow"), None: ("", "", None, "allow"),
        urls[5]: ("bad.com", "/fr/1", "com/fr/", "allow")}


def test_main_text_leaves_out_template_and_asides(spark):
    page = ("<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a>menu {0}</a></nav><div class='lead'>Always here</div>"
            "<div class='body'><h2>Title {0}</h2><p>First&nbsp;&amp; <b>bold</b><br>line {0}<p>Second</p></div><form>f</form>"
            "<div class='comments'><p>reader {0}</p></div><script>var x='</p>'</script><footer>foot {0}</footer></body>")
    rows = [(i, "http://a.com/", page.format(i)) for i in range(6)] + [(9, None, None), (None, "http://b.com", ""), (10, "x", "<p>cut <b>of")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nFirst & bold line {i}\nSecond" for i in range(6)} | {9: "", None: "", 10: "cut of"}


def page_texts(spark, *bodies):
    """The main text of pages of one host."""
    rows = [(i, "http://a.com/", html) for i, html in enumerate(bodies)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [found[i] for i in range(len(rows))]


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><nav>menu</nav><p>{}</p><div class='sidebar'>x</div>",
    "<body class='sidebar'><p>{}</p>",
    "<body><div class='post has-comments'><p>{}</p></div>",
    "<body><form id='search'><div class='nav'>a menu</div><div class='widget'><p>{}</p></div></form><footer>foot</footer>",
    "<body><div class='sidebar'><article>{}</article></div><div class='comments'>a reader's much longer answer to all of it</div>",
    "<body><main class='share'>{}<article class='comment'>one</article><article class='comment'>two</article></main>"])
def test_names_of_outer_elements_hide_no_article(spark, page):
    texts = [f"The text of page {i}" for i in range(4)]
    assert page_texts(spark, *map(page.format, texts)) == texts


def test_main_text_beside_teasers_in_articles(spark):
    page = "<div class='story'><p>Story {0} at length</p></div><div class='related'><article>Teaser {0}</article><article>Other {0}</article></div>"
    assert page_texts(spark, *(page.format(i) for i in range(4))) == [f"Story {i} at length" for i in range(4)]
    page = "<div class='story'>Story {0}</div><article>Teaser {0}</article>"
    assert all(text.startswith(f"Story {i}") for i, text in enumerate(page_texts(spark, *(page.format(i) for i in range(4)))))


def test_template_of_rarer_layouts(spark):
    usual = [f"<div class='story'><p>Story {i}</p></div>" for i in range(6)]
    # Each of these has a layout of its own.
    rarer = [f"<div class='shop'><p>Free delivery</p><h2>Thing {i}</h2><h{i + 3}>Price {i}</h{i + 3}></div>" for i in range(3)]
    assert page_texts(spark, *usual, *rarer) == [f"Story {i}" for i in range(6)] + [f"Thing {i}\nPrice {i}" for i in range(3)]


def test_cheapest_repairs_equal_exhaustive_search():
    for roles in product((0, 1, 2, None), repeat=4):
        cost = {chat_format.START: 0}
        for role in roles:
            after = {}
            for state, to, price, _, _ in chat_format.moves_for(role):
                if state in cost:
                    after[to] = min(after.get(to, 99), cost[state] + price)
            cost = after
        path = chat_format.repair(list(roles))
        assert sum(x[2] for x in path) == min(cost.values())
        assert [x[0] for x in path] == [chat_format.START, *(x[1] for x in path[:-1])]


def test_conversations_over_many_tasks_render_alike(spark):
    rng = random.Random(7)  # made-up chat turns
    rows = [(rng.choice((1, 1, 1, 2, None)), i // 2, rng.choice(("user", "assistant", "system", "bot", None)), f"t{i}") for i in range(300)]
    turns = spark.createDataFrame(rows + [(3, None, "user", None)], "conv_id long, turn int, role string, text string")

    def text():
        parts = {}
        for r in chat_format.render_conversations(turns).orderBy("place").collect():
            parts.setdefault(r.conv_id, []).append(r.rendered)
        return {k: "".join(v) for k, v in parts.items()}

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        many = text()
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert text() == many
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert many[3] == "<|im_start|>user\n<|im_end|>\n"
    assert all(many[1].count(f"t{i}") for i, r in enumerate(rows) if r[0] == 1)


@pytest.mark.parametrize("run", [
    lambda d, s: byte_bpe.encode_texts(d, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    lambda d, s: exact_dedup.mark_copies(d), lambda d, s: exact_dedup.drop_copies(d), lambda d, s: ngram_join.linked_documents(d),
    lambda d, s: ngram_join.drop_similar(d), lambda d, s: decontamination.contained_items(d, s.createDataFrame([], "item_id int, text string"))])
def test_empty_tables(spark, run):
    assert run(docs(spark, []), spark).count() == 0


def test_fixed_split_follows_the_checksum(spark):
    rows = language_id.held_out("doc_id", 3, 1)
    found = spark.range(200).select(F.col("id").alias("doc_id")).withColumn("x", rows).collect()
    assert all(r.x == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)


def test_pages_with_broken_markup_keep_their_text():
    cases = {"<p>if a<![b] then</p>": "if a", "<p>if a<![b then": "if a<![b then", "<p>one</i></div></section> two": "one two", "<p>a < b <": "a < b <"}
    for html, text in cases.items():
        assert " ".join(" ".join(x[3] for x in page_text.PageBlocks(html).blocks).split()) == text
    # Each would take hours if the parser looked again at what it has seen.
    for html in ("<p>" + " a<b" * 250_000, "<div>" * 30_000 + "</section></ul>" * 60_000 + "end", "<!-- " * 200_000):
        page_text.PageBlocks(html)

"""The classifier holds weights only for terms that tell texts apart. Texts are made up for the test."""

from mentionflow.operators import model as md


def test_terms_alike_in_all_texts_take_no_room(spark):
    rows = [("An oak grew", 0), ("An elm grew", 1)] * 4
    train = spark.createDataFrame(rows, "text string, label int")
    model = md.train_classifier(train, rounds=5)
    assert model.stages[-2].numFeatures == 7  # oak, elm, the pairs with them, and a constant
    got = {x.text: x.prediction for x in md.classify(model, train).collect()}
    assert got == {"An oak grew": md.CLASS_NAMES[0], "An elm grew": md.CLASS_NAMES[1]}


def test_training_texts_may_all_be_alike(spark):
    train = spark.createDataFrame([("An oak grew", 0), ("An oak grew", 1)], "text string, label int")
    scored = md.classify(md.train_classifier(train, rounds=2), train).collect()
    assert len({x.probability for x in scored}) == 1

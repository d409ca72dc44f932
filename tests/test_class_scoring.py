"""Tests for scoring with a model that is too large to broadcast in full."""

from pyspark.sql import functions as F

from dockledger.models import naive_bayes
from tests.support import assert_rows_equal, measured


def test_examples_are_not_shuffled_per_label(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features = naive_bayes.features(
        site=F.expr("array(string(id % 600))"), hauler=F.expr("array(string(id % 7))")
    )
    examples_df = spark.range(3_000).select(
        "id", F.expr("string(id % 200) AS name"), features
    )
    model = naive_bayes.NaiveBayes.fit(examples_df, "name")
    expected = model.predict(examples_df, ["id"], "name").collect()
    assert len(expected) == 3_000 and all(
        row.prediction == row.name for row in expected
    )

    monkeypatch.setattr(naive_bayes, "BROADCAST_COUNTS", 1_700)
    with measured(spark) as metrics:
        assert_rows_equal(model.predict(examples_df, ["id"], "name"), expected)
    assert metrics["shuffled_rows"] < 10 * len(expected)

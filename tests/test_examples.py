"""Tests for assembling encoded applications into model inputs."""

from types import SimpleNamespace

from riskloom.operators.frames import select_columns
from riskloom.operators.sampling import ClassCounts
from riskloom.plans import inputs


def test_applications_are_encoded_once(spark, monkeypatch):
    encoded_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            encoded_row_count.add(len(batch))
            yield batch

    exprs = {
        "application_id": "id",
        "split": "IF(id < 8, 'train', 'test')",
        "fold": "1",
        "is_default": "int(id % 2)",
    }
    split_df = select_columns(spark.range(10), **exprs, x="double(id)")
    encoder = SimpleNamespace(names={"x": "x"})
    monkeypatch.setattr(inputs, "divided_loans", lambda *_: split_df)
    monkeypatch.setattr(
        inputs,
        "encode_sides",
        lambda df: (df.mapInArrow(count_rows, df.schema), encoder),
    )
    assert inputs.load_loan_examples(spark, "unused").counts == {
        "train": ClassCounts(8, 4),
        "test": ClassCounts(2, 1),
    }
    assert encoded_row_count.value == 10

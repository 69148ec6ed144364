"""Test running corpus steps from the CLI and chaining them through their published tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm.cli import main
from riskloom.sources.outputs import find_published, get_published


def test_cleaning_steps_can_be_chained(spark, tmp_path):
    # The email address, password and benchmark item are synthetic test data.
    benchmark_text = "which of these seven rivers flows north"
    texts = [
        "write to ann@mail.test with password=notarealone",
        f"Quiz: {benchmark_text}?",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    data_dir = tmp_path
    for step in (
        ["redact_personal_data"],
        ["redact_secrets"],
        ["drop_contaminated", f"--benchmark-dir={tmp_path}"],
    ):
        main([*step, f"--data-dir={data_dir}", f"--output-dir={tmp_path / step[0]}"])
        data_dir = tmp_path / step[0]
    assert dict(get_published(spark, str(data_dir)).read("documents").collect()) == {
        1: "write to [EMAIL] with [ASSIGN]",
        3: None,
    }


def test_missing_table_raises_without_publishing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="documents"):
        main(
            [
                "find_secrets",
                f"--data-dir={tmp_path}",
                f"--output-dir={tmp_path / 'out'}",
            ]
        )
    assert find_published(spark, str(tmp_path / "out")) is None

"""Test that compression shrinks the semicolon-delimited CSV export without changing its content."""

from __future__ import annotations

import gzip

from tests.rows import report, table
from tests.support import assert_same_rows
from tradegrain import StudyConfig
from tradegrain.plans.exchange import export_semicolon_csv


def test_gzip_export_preserves_content_and_reduces_size(spark, tmp_path):
    reports_df = table(
        spark,
        "trade_reports",
        [report("AAA", "X", 'B;"\né', i / 7) for i in range(300)],
    )
    reports_df.coalesce(1).write.parquet(str(tmp_path / "trade_reports.parquet"))
    assert_same_rows(
        export_semicolon_csv(spark, str(tmp_path), out_dir=str(tmp_path / "packed")),
        reports_df,
        tolerance=0,
    )
    export_semicolon_csv(
        spark,
        str(tmp_path),
        StudyConfig(export_compression="none"),
        str(tmp_path / "bare"),
    )
    (compressed_file,), (uncompressed_file,) = tmp_path.glob(
        "packed/*/*.csv.gz"
    ), tmp_path.glob("bare/*/*.csv")
    assert uncompressed_file.read_bytes().startswith(b"batch_id;period;")
    assert (
        gzip.decompress(compressed_file.read_bytes()) == uncompressed_file.read_bytes()
    )
    assert compressed_file.stat().st_size < uncompressed_file.stat().st_size / 4

"""Generate dirty and empty copies of the test tables to simulate real-world data quality issues."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradegrain.sources.schemas import SCHEMAS

# Synthetic, deliberately corrupted test values.
EDGE_CASE_NUMBERS = [None, 0.0, -7.5, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "2013\n",
    'a;b,"c"\\',
    "line\r\nbreak",
    "٢٠١٣",
    "\U0001f332",
]

# Columns that may be corrupted. The rest are row identifiers or are always populated.
CORRUPTIBLE_COLUMNS = {
    "trade_reports": "period reporter_iso reporter_desc flow_code partner_iso partner_desc cmd_code cmd_desc "
    "classification_code net_wgt primary_value released_at",
    "trade_revisions": "period reporter_iso reporter_desc partner_desc cmd_code net_wgt primary_value released_at",
    "forestry_stats": "area_code_iso3 element item_code year value note",
    "policy_codes": "country due_diligence_policy year_implementation classification code parent_code level",
    "placebo_codes": "country due_diligence_policy year_implementation classification code parent_code level",
    "hs_classification": "description parent_code",
    "hs_successions": "to_code",
    "item_bridge": "kg_per_unit",
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, adding duplicates, key conflicts, corrupted values, and a hot key with a third of reports."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        if name in CORRUPTIBLE_COLUMNS:
            corrupted_rows = [
                _corrupt_row(row, rows, name, rng)
                for row in rng.sample(rows, len(rows) // 4)
            ]
            if name == "trade_revisions":
                corrupted_rows = [
                    row | {"revision_id": 10**9 + i}
                    for i, row in enumerate(corrupted_rows)
                ]
            rows += corrupted_rows + rng.sample(rows, len(rows) // 20)
        if name == "trade_reports":
            hot_row = next(
                row
                for row in rows
                if row["period"] == "2013"
                and (row["cmd_code"] or "").startswith("4403")
            )
            rows += [hot_row] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_row(
    row: dict, rows: list[dict], table_name: str, rng: random.Random
) -> dict:
    column = rng.choice(CORRUPTIBLE_COLUMNS[table_name].split())
    edge_cases = {float: EDGE_CASE_NUMBERS, str: EDGE_CASE_STRINGS}.get(
        type(row[column]), [None]
    )
    return row | {
        column: (
            rng.choice(edge_cases) if rng.random() < 0.5 else rng.choice(rows)[column]
        )
    }


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(Path(source_dir, f"{name}.parquet")).empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)

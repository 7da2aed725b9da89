"""Copies of the input tables with deliberately corrupted values. All data is synthetic.

Only the invariants that loads rely on are preserved: ids stay unique and non-null, and duplicate rows stay
identical. Any other value may become null, extreme or malformed. Timestamps are truncated to produce many
ties, and most tables are skewed so that one hot key holds a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: the key columns, the other non-nullable columns, and the hot key.
_TABLES = {
    "export_files": (["path"], ["modified_at", "content"], {}),
    "export_rows": (
        ["file_name", "row_no"],
        ["spu_id", "sku_id", "listing_status"],
        {"spu_id": 700001},
    ),
    "catalog_pages": (["crawl_id", "page_num"], ["brand", "fetched_at"], {}),
    "products": (["spu_id"], [], {"style_id": "io1000-001 "}),
    "variants": (["sku_id"], ["spu_id"], {"spu_id": 700001}),
    "variant_snapshots": (["sku_id", "load_date"], ["spu_id"], {"spu_id": 700001}),
    "search_pages": (["lookup_id"], ["style_id", "fetched_at"], {}),
    "option_payloads": (["visit_id"], ["goods_no", "fetched_at"], {}),
    "offer_log": (
        ["seq"],
        ["style_id", "found", "in_stock", "updated_at"],
        {"style_id": "IO1000-001", "goods_no": "1"},
    ),
    "pick_log": (
        ["pick_id"],
        ["spu_id", "style_id", "snapshot_at"],
        {"spu_id": 700001, "size_kr": "265"},
    ),
    "price_history": (
        ["seq"],
        ["spu_id", "style_id", "snapshot_at"],
        {"spu_id": 700001, "size_kr": "265"},
    ),
    "observations": (
        ["seq"],
        ["spu_id", "sku_id", "style_id", "size_kr", "goods_no", "observed_at"],
        {"spu_id": 700001, "size_kr": "265"},
    ),
}
_IDS = ("spu_id", "sku_id", "listing_status", "listing_eligibility")
_CORRUPTED_SHARE = 0.08


def write_corrupted_tables(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Copy each table from ``source_dir`` to ``target_dir``, corrupted, shuffled and split into several files."""
    for name, (key_columns, required_columns, hot_key) in _TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(
                f"{seed} {name} {[row[column] for column in key_columns]}"
            )
            if rng.random() < 1 / 3:
                row.update(hot_key)
            for column, value in row.items():
                if isinstance(value, datetime):
                    row[column] = value = value.replace(
                        minute=value.minute // 10 * 10, second=0
                    )
                if column not in key_columns and rng.random() < _CORRUPTED_SHARE:
                    choices = (
                        [value] if column in _IDS else _get_corrupted_values(value)
                    )
                    row[column] = rng.choice(
                        choices
                        if column in required_columns
                        else [None, None, *choices]
                    )
        random.Random(seed).shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)


def _get_corrupted_values(value) -> list:
    match value:
        case bool():
            return [not value]
        case int():
            return [0, 1, -value, value + 1, value * 10**5]
        case str():
            return [
                "",
                " ",
                "None",
                value.lower(),
                f"{value}  ",
                f"\N{NO-BREAK SPACE}{value}\n",
            ]
        case datetime():
            return [
                value.replace(hour=0, minute=0),
                value - timedelta(days=1),
                value + timedelta(microseconds=1),
            ]
        case list():
            return [[], [None, *value], value[::-1], value + value]
    return [value]

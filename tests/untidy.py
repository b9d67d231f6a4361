"""Build a dirty copy of a study dataset with edge-case keys and rows. All added rows are synthetic test data."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coppice.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")

# Remap selected keys to values outside the 32-bit integer range.
SITE_ID_MAPPING = {4: 5_000_000_000}
ID_MAPPINGS = {
    "site": SITE_ID_MAPPING,
    "site_no": SITE_ID_MAPPING,
    "plot": {7: 2**40},
    "plot_no": {7: 2**40},
    "model_id": {1: 2**35},
}

START_DATE_DESCRIPTOR = ("Plot description", "S", "Survey start date", 1)
SPECIAL_CHARS_NOTE = ' "No Chalara",\r\nsee\\"sheet\\ tŷ 🌳\r'

EXTRA_ROWS = {
    "taxa": [
        (7.25, 7.0, "Twin", "f"),
        (7.2, 7.0, None, "g"),
        (8.0, None, "Rubus fruticosus agg.", "w"),
        (9.0, 9.0, "Moss", "b"),
        (NAN, INF, "NA", "f"),
    ],
    "flora_new": [
        (1, 1, "Twin", 7.2, 40.0),
        (1, 2, "Twin", 7.25, INF),
        (1, 2, " bramble ", 8.0, -3.0),
        (1, 900, "NA", 9.0, 5.0),
        (1, 3, "", NAN, 5.0),
        (1, 3, "too long", 1e15, 5.0),
        (77, 1, "Twin", 7.2, NAN),
    ],
    "flora_old": [
        (1, 1, 7.2, INF, 1, None),
        (1, 1, 7.2, -INF, 1, ""),
        (1, 1, 7.2, 6.0, 2, None),
        (1, 1, 7.2, 6.0, 2, ""),
        (1, 1, 7.2, 6.0, 2, "B"),
        (1, 1, 7.21, 11.0, 2, ""),
        (1, 1, 7.2, 50.0, 3, ""),
        (1, 1, -INF, 50.0, 1, ""),
    ],
    "stems_new": [
        (1, 1, 1, "Fraxinus excelsior", INF, None, "Yes", " a"),
        (1, 901, 3, "Fraxinus excelsior", -0.0, "yes", "Yes", ""),
        (77, 1, 2, "Fraxinus excelsior", 5.0, "No", None, "a"),
        (1, 2, 1, "NA", 10.0, None, None, None),
    ],
    "stems_old": [
        (1, 2, 1, 3, 617822.0, "Fraxinus excelsior", "Live", -500),
        (1, 902, 1, 3, 617822.0, "Fraxinus excelsior", "L", 0),
        (1, 903, 2, 3, 617822.0, "Fraxinus excelsior", "L", 2**31 - 1),
        (1, 903, 2, 3, 617822.0, "Fraxinus excelsior", "L", 2**31 - 1),
        (1, 3, 1, 3, NAN, None, "Live", 1),
    ],
    "descriptors_new": [
        (71, 6, *START_DATE_DESCRIPTOR, "soon"),
        (77, 1, *START_DATE_DESCRIPTOR, "29 February 1980"),
        (78, 1, "Notes", "N", "Note", None, SPECIAL_CHARS_NOTE),
        (1, 1, *START_DATE_DESCRIPTOR, "1.1.2030"),
    ],
    "descriptors_old": [
        (77, None, None, None, None, "31/02/71", "1-jAn-03\n", "NA", -5.0, 10.0),
        (78, None, None, None, None, None, None, "Wales", 1e9, 0.0),
        (78, None, None, None, None, None, None, " wales", NAN, INF),
    ],
}


def write_dirty_copy(source_dir: Path, output_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        columns = table.to_pydict()
        for column_index, (column, values) in enumerate(columns.items()):
            id_mapping = ID_MAPPINGS.get(column, {})
            columns[column] = [id_mapping.get(value, value) for value in values]
            columns[column] += [row[column_index] for row in EXTRA_ROWS.get(name, ())]
        if name == "model_draws":
            # Set the site ID to null for one draw of a site effect.
            columns["site_no"][columns["site_no"].index(1)] = None
        pq.write_table(pa.table(columns, table.schema), output_dir / f"{name}.parquet")

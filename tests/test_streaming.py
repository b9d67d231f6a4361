"""Tests that streaming queries recover from a failure between the sink write and the checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException

from coppice.sources.keyed import KeyedTable
from coppice.streaming import live
from coppice.streaming.arrivals import read_inbox


class FailAfterWriteTable(KeyedTable):
    """A keyed table that fails after writing its second batch, before the stream commits it to the checkpoint."""

    def upsert(self, changes_df, batch_id):
        written = super().upsert(changes_df, batch_id)
        if written and batch_id == 1:
            raise RuntimeError("stopped")
        return written


@pytest.fixture
def follow(spark, rows_of, tmp_path, monkeypatch):
    """Return a runner that writes two input files, fails in the second micro-batch, writes a third and restarts."""

    def run(stream_job, table_name, batches, *lookups):
        def write_input_file(rows):
            rows_of(table_name, *rows).coalesce(1).write.parquet(
                str(tmp_path / "inbox"), mode="append"
            )

        def run_stream():
            return stream_job(
                read_inbox(spark, str(tmp_path / "inbox"), table_name, 1),
                *lookups,
                str(tmp_path / "state")
            )

        write_input_file(batches[0])
        write_input_file(batches[1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(live, "KeyedTable", FailAfterWriteTable)
            run_stream()
        write_input_file(batches[2])
        return sorted(run_stream().collect())

    return run


def test_later_cover_values_overwrite_earlier_values(follow, rows_of):
    batches = [
        [(1, 1, "", 1.0, 10.0), (1, 2, "", 1.0, 10.0), (1, 3, "", 3.0, 8.0)],
        [(1, 1, "", 1.0, 30.0), (1, 2, "", 3.0, 20.0)],
        [(1, 2, "", 1.0, None), (1, 3, "", 3.0, 8.0)],
    ]
    taxa_df = rows_of("taxa", (1.0, 1.0, "Forb", "f"), (3.0, 3.0, "Grass", "g"))
    assert follow(live.follow_plot_diversity, "flora_new", batches, taxa_df) == [
        (1, 1, 1, 0, 30, 0, 0, 0),
        (1, 2, 2, None, 0, 0, 20, 0),
        (1, 3, 1, 0, 0, 0, 8, 0),
    ]


def test_identical_stems_are_each_counted_exactly_once(follow, rows_of):
    oak = (1, 1, 1, "Oak", 12.0)
    batches = [
        [oak, (1, 2, 1, "Oak", 12.0)],
        [oak, oak],
        [oak, (1, 2, 1, "Oak", 300.0)],
    ]
    tree_taxa_df = rows_of("tree_taxa", (1.0, 1.0, "Oak", "T"))
    assert follow(live.follow_stand_structure, "stems_new", batches, tree_taxa_df) == [
        (1, 1, 4, pytest.approx(122.718463), pytest.approx(4 * 122.718463), 1),
        (1, 2, 2, None, 0, 1),
    ]


def test_duplicate_descriptors_do_not_affect_prevalence(follow):
    def make_descriptor(plot, text, title="Note"):
        return 1, plot, "", "", title, 1, text

    batches = [
        [
            make_descriptor(1, "healthy"),
            make_descriptor(2, "soon", "Survey start date"),
        ],
        [
            make_descriptor(1, "Chalara"),
            make_descriptor(2, "9-Jul-21", "Survey start date"),
        ],
        [
            make_descriptor(1, "Chalara"),
            make_descriptor(3, "5-Jul-21", "Survey start date"),
            make_descriptor(4, "1-Jan-20"),
        ],
    ]
    ((site, *metrics, first_date, last_date),) = follow(
        live.follow_dieback_prevalence, "descriptors_new", batches
    )
    assert (site, *metrics, str(first_date), str(last_date)) == (
        1,
        4,
        1,
        0.25,
        "2021-07-05",
        "2021-07-09",
    )

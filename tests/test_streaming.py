"""Streaming jobs match their batch equivalents across restarts, replayed micro-batches and out-of-order data."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linksieve.collection.clients import HttpResponse
from linksieve.collection.pages import collect_responses
from linksieve.operators.lexical import lexical_features
from linksieve.plans import features, status
from linksieve.plans.inputs import DataFolder
from linksieve.queries import cleaning_sql
from linksieve.sources.outputs import OutputFolder
from linksieve.streaming import feeds, fetches, lists
from linksieve.streaming.runner import StreamRun
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_rows, collect_rows
from tests.odd_tables import HOT_URL


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "run"), files_per_batch=1)


@pytest.fixture
def deliver(built, tmp_path):
    """Return a function that writes the given splits (0-2) of a shuffled table and returns their input directory."""

    def write_splits(table_name, *splits):
        table = pq.read_table(built.location(table_name))
        indices = random.Random(0).sample(range(len(table)), len(table))
        (tmp_path / table_name).mkdir(exist_ok=True)
        for split in splits:
            pq.write_table(
                table.take(indices[split::3]),
                tmp_path / table_name / f"{split}.parquet",
            )
        return str(tmp_path / table_name)

    return write_splits


def remove_last_checkpoint_commit(run):
    """Delete the latest checkpoint commit to simulate a crash just after the last micro-batch was written."""
    commits_dir = Path(run.folder, "progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_streaming_cleaning_matches_batch_cleaning(built, run, deliver):
    feeds.stream_clean_sources(
        run, deliver("primary_feed", 0), deliver("secondary_feed", 0, 1)
    )
    remove_last_checkpoint_commit(run)
    initially_kept_urls = {
        row["normalized_url"]
        for row in collect_rows(feeds.read_address_states(run))
        if row["key_state"] == "kept"
    }
    feeds.stream_clean_sources(
        run, deliver("primary_feed", 1, 2), deliver("secondary_feed", 2)
    )
    expected = Dataset(built.folder).sql(f"""{cleaning_sql.WITH_CLEANED}
        SELECT *, if(source IS NULL, 'conflict', 'kept') AS key_state
        FROM (SELECT normalized_url, count(*) AS reports FROM valid GROUP BY 1)
        LEFT JOIN cleaned USING (normalized_url)""")
    assert_rows(feeds.read_address_states(run), expected)
    assert any(
        row["key_state"] == "conflict" and row["normalized_url"] in initially_kept_urls
        for row in expected
    )


def test_status_upsert_keeps_latest_fetch(built, run, deliver):
    fetches.stream_status_upsert(run, deliver("http_responses", 0, 1), built.suffixes)
    remove_last_checkpoint_commit(run)
    fetches.stream_status_upsert(run, deliver("http_responses", 2), built.suffixes)
    dataset = Dataset(built.folder)
    assert_rows(
        fetches.open_status_table(run).read(),
        [fetch | dataset.status(url) for url, fetch in dataset.fetches.items()],
    )


def test_progress_counts_each_fetch_once(built, run, deliver):
    fetches.stream_fetch_progress(run, deliver("http_responses", 0, 1))
    remove_last_checkpoint_commit(run)
    fetches.stream_fetch_progress(run, deliver("http_responses", 2))
    expected = Dataset(built.folder).sql(
        """SELECT to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
                  count(error_kind) AS failures, count(*) FILTER (error_kind = 'timeout') AS timeouts,
                  avg(elapsed_s) FILTER (error_kind IS NULL AND isfinite(elapsed_s)) AS mean_elapsed_s,
                  count(*) / 3600 AS fetches_per_second
           FROM (SELECT DISTINCT ON (fetch_id) * FROM http_responses) GROUP BY 1"""
    )
    assert_rows(fetches.open_progress_table(run).read(), expected)


def test_each_new_list_file_is_featurized_exactly_once(spark, built, run, tmp_path):
    input_dir = tmp_path / "lists"
    input_dir.mkdir()
    (input_dir / "first_mail.csv").write_text(
        f"url,label,source\n{HOT_URL},1,1\n,0,1\n"
    )
    os.utime(input_dir / "first_mail.csv", (time.time() - 5,) * 2)
    (input_dir / "notes.txt").write_text("not a list")
    lists.featurize_new_files(run, str(input_dir), built, pattern="*_mail.csv")
    remove_last_checkpoint_commit(run)
    (input_dir / "second_mail.csv").write_text(
        "url,label,source\nhttps://shop.test,0,2\n"
    )
    lists.featurize_new_files(run, str(input_dir), built, pattern="*_mail.csv")
    dataset = Dataset(built.folder)
    # notes.txt does not match the pattern but still consumes batch ID 1.
    rows = [
        {"url": HOT_URL, "label": 1, "source": 1, "batch": 0},
        {"url": "https://shop.test", "label": 0, "source": 2, "batch": 2},
    ]
    expected = [
        row | dataset.rules.v2(row["url"]) | dataset.network(row["url"]) for row in rows
    ]
    assert_rows(lists.read_features(run), expected)


def test_preserves_columns_from_upstream_stage_outputs(spark, built, tmp_path):
    input_path = tmp_path / "mail.csv"
    outputs = OutputFolder(str(tmp_path / "lists"))
    input_path.write_text(f"url,label\n{HOT_URL},1\n")
    features.run_lexical(
        [status.run_status(str(input_path), built, outputs).location], built, outputs
    )
    Path(outputs.folder, "own [1].csv").write_text(f"note,url\nmine,{HOT_URL}\n")
    Path(outputs.folder, "unusable.csv").write_text("link\nx\n")
    run = StreamRun(spark, str(tmp_path / "run"))
    dataset = Dataset(built.folder)
    lists.featurize_new_files(run, outputs.folder, built, "*.csv")
    base_row = (
        {"url": HOT_URL, "batch": 0}
        | dataset.rules.v2(HOT_URL)
        | dataset.network(HOT_URL)
    )
    stage_row = (
        base_row
        | {"label": 1}
        | {
            name: value
            for name, value in dataset.status(HOT_URL).items()
            if value != ""
        }
    )
    assert len(lists.read_features(run).columns) == 128 + 2
    assert_rows(
        lists.read_features(run), [stage_row, stage_row, base_row | {"note": "mine"}]
    )


def test_stream_tolerates_invalid_files_and_schema_conflicts(spark, built, tmp_path):
    input_dir = tmp_path / "lists"
    run = StreamRun(spark, str(tmp_path / "run"))
    input_dir.mkdir()
    pq.write_table(
        pa.table({"url": ["a.test"], "note": [7]}), input_dir / "a [1].parquet"
    )
    (input_dir / "b.csv").write_text("url,note,batch\nb.test,text,mine\n")
    # These files are intentionally invalid.
    (input_dir / "cut.parquet").write_bytes(
        (input_dir / "a [1].parquet").read_bytes()[:-9]
    )
    (input_dir / "notes.txt").write_text("not a list")
    (input_dir / "empty.csv").touch()
    lists.featurize_new_files(run, str(input_dir), built)

    pq.write_table(
        pa.table({"url": ["c.test"], "note": [[1.5]], "note_": ["own"]}),
        input_dir / "c.parquet",
    )
    (file_to_delete := input_dir / "withdrawn.csv").write_text("url\nd.test\n")
    with pytest.raises(StreamingQueryException, match="Input not found"):
        lists.featurize_new_files(
            run, str(input_dir), DataFolder(spark, str(tmp_path / "no-data"))
        )
    file_to_delete.unlink()
    lists.featurize_new_files(run, str(input_dir), built)

    result_df = lists.read_features(run).select(
        "url", "batch", "batch_", "note", "note_", "note__"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a.test", 0, None, 7, None, None),
        ("b.test", 0, "mine", None, "text", None),
        ("c.test", 1, None, None, "own", [1.5]),
    ]


def test_running_stream_picks_up_responses_collected_after_start(
    spark, built, tmp_path
):
    shutil.copytree(
        built.folder,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("http_responses.parquet"),
    )
    (tmp_path / "lists").mkdir()
    data = DataFolder(spark, str(tmp_path / "data"))
    run = StreamRun(spark, str(tmp_path / "run"), interval="1 second")

    def collect_and_enqueue_url(url):
        response = HttpResponse(
            200, "<title>abc</title>", [("Content-Type", "text/html")]
        )
        collect_responses(
            spark.createDataFrame([(url,)], "url string"), lambda *_: response, data
        )
        (tmp_path / "draft").write_text(f"url\n{url}\n")
        (tmp_path / "draft").rename(tmp_path / f"lists/{url}.csv")

    def await_batch(batch_id):
        while not Path(run.folder, f"progress/commits/{batch_id}").exists():
            assert not stream_future.done(), stream_future.exception()
            time.sleep(0.2)

    collect_and_enqueue_url("early.test")
    with ThreadPoolExecutor(1) as executor:
        stream_future = executor.submit(
            lists.featurize_new_files, run, str(tmp_path / "lists"), data
        )
        try:
            await_batch(0)
            collect_and_enqueue_url("late.test")
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert dict(lists.read_features(run).select("url", "title_length").collect()) == {
        "early.test": 3,
        "late.test": 3,
    }

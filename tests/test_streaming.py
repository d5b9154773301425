import os
import shutil

import pyarrow.parquet as pq

from insightkit.plans import community as cm
from insightkit.plans import community_jobs, monitor_jobs
from insightkit.sources.tables import read_table
from insightkit.streaming import activity_stream, offer_stream
from insightkit.streaming.upsert import read_upserted
from tests.conftest import data_dir


def _split_table(src, dst_dir, name, parts):
    table = pq.read_table(src)
    os.makedirs(f"{dst_dir}/{name}.parquet")
    step = (table.num_rows + parts - 1) // parts
    # Later slices first, so lines arrive out of order.
    for i, start in enumerate(reversed(range(0, table.num_rows, step))):
        pq.write_table(table.slice(start, step), f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_activity_stream_restart_counts_each_line_once(spark, scratch_dir):
    src = f"{data_dir('sf0.01')}/forum_posts.parquet"
    stream_dir = f"{scratch_dir}/in"
    os.makedirs(stream_dir)
    _split_table(src, f"{scratch_dir}/all", "forum_posts", 4)
    files = sorted(os.listdir(f"{scratch_dir}/all/forum_posts.parquet"))
    os.makedirs(f"{stream_dir}/forum_posts.parquet")
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.link(f"{scratch_dir}/all/forum_posts.parquet/{f}", f"{stream_dir}/forum_posts.parquet/{f}")
        q = activity_stream.start_activity_stream(spark, stream_dir, table, checkpoint, max_files_per_trigger=1)
        q.awaitTermination()
    got = read_upserted(spark, table).select("community", "author", "n_posts", "last_retrieved")
    expected = activity_stream.activity_counts(read_table(spark, data_dir("sf0.01"), "forum_posts"))
    assert _rows(got) == _rows(expected)
    batch_activity = community_jobs.run_author_activity(spark, data_dir("sf0.01")).select("community", "author", "n_posts")
    assert _rows(got.select("community", "author", "n_posts")) == _rows(batch_activity)


def test_offer_stream_matches_batch_latest(spark, scratch_dir):
    _split_table(f"{data_dir('sf0.01')}/listing_pages.parquet", scratch_dir, "listing_pages", 3)
    shutil.copy(f"{data_dir('sf0.01')}/tracked_models.parquet", f"{scratch_dir}/tracked_models.parquet")
    q = offer_stream.start_offer_stream(spark, scratch_dir, f"{scratch_dir}/table", f"{scratch_dir}/cp",
                                        max_files_per_trigger=1)
    q.awaitTermination()
    got = read_upserted(spark, f"{scratch_dir}/table").select(*offer_stream.KEYS, "crawled_at", "price", "status",
                                                              "clearance", "n_sightings")
    pages = read_table(spark, data_dir("sf0.01"), "listing_pages")
    catalogue = read_table(spark, data_dir("sf0.01"), "tracked_models")
    from insightkit.plans.price_monitor import all_offers
    expected = offer_stream.flatten(offer_stream.latest_offers(all_offers(pages), catalogue))
    assert _rows(got) == _rows(expected)


def test_activity_counts_follow_a_rewritten_file(spark, scratch_dir):
    posts = pq.read_table(f"{data_dir('sf0.001')}/forum_posts.parquet")
    for n_lines in (300, posts.num_rows):
        pq.write_table(posts.slice(0, n_lines), f"{scratch_dir}/forum_posts.parquet")
        got = activity_stream.run_activity_stream_counts(spark, scratch_dir)
        assert _rows(got) == _rows(activity_stream.activity_counts(read_table(spark, scratch_dir, "forum_posts")))

"""Each job against its DuckDB statement, over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest

from potluck.plans import batches, messages, recipes, scoring, streams, vectors

CASES = {
    "tokenize_text": (recipes.tokenize_text, recipes.TOKENIZE_TEXT_SQL),
    "filter_has_tokens": (recipes.filter_has_tokens, recipes.FILTER_HAS_TOKENS_SQL),
    "token_document_frequency": (recipes.token_document_frequency, recipes.TOKEN_DOCUMENT_FREQUENCY_SQL),
    "tokens_per_recipe_histogram": (recipes.tokens_per_recipe_histogram, recipes.TOKENS_PER_RECIPE_HISTOGRAM_SQL),
    "usable_rows_by_site": (recipes.usable_rows_by_site, recipes.USABLE_ROWS_BY_SITE_SQL),
    "split_phrases": (recipes.split_phrases, recipes.SPLIT_PHRASES_SQL),
    "clean_phrases": (recipes.clean_phrases, recipes.CLEAN_PHRASES_SQL),
    "out_of_order_messages": (messages.out_of_order_messages, messages.OUT_OF_ORDER_MESSAGES_SQL),
    "resume_positions": (messages.resume_positions, messages.RESUME_POSITIONS_SQL),
    "cumulative_slices": (batches.cumulative_slices, batches.CUMULATIVE_SLICES_SQL),
    "batch_file_inventory": (batches.batch_file_inventory, batches.BATCH_FILE_INVENTORY_SQL),
    "validate_requests": (scoring.validate_requests, scoring.VALIDATE_REQUESTS_SQL),
    "request_outcome_summary": (scoring.request_outcome_summary, scoring.REQUEST_OUTCOME_SUMMARY_SQL),
    "silhouette": (vectors.silhouette, vectors.SILHOUETTE_SQL),
    "silhouette_per_cluster": (vectors.silhouette_per_cluster, vectors.SILHOUETTE_PER_CLUSTER_SQL),
    "assign_fixed_centres": (vectors.assign_fixed_centres, vectors.ASSIGN_FIXED_CENTRES_SQL),
    "json_ingest": (messages.json_ingest, messages.JSON_INGEST_SQL),
    "corrupt_messages_quarantine": (messages.corrupt_messages_quarantine, messages.CORRUPT_MESSAGES_QUARANTINE_SQL),
    "tokenize_mixed_ner": (messages.tokenize_mixed_ner, messages.TOKENIZE_MIXED_NER_SQL),
    "tokenize_array": (messages.tokenize_array, messages.TOKENIZE_ARRAY_SQL),
    "count_or_age_batches": (messages.count_or_age_batches, messages.COUNT_OR_AGE_BATCHES_SQL),
    "batch_close_summary": (messages.batch_close_summary, messages.BATCH_CLOSE_SUMMARY_SQL),
    "json_batch_sink": (messages.json_batch_sink, messages.JSON_BATCH_SINK_SQL),
    "compact_batch_files": (batches.compact_batch_files, batches.COMPACT_BATCH_FILES_SQL),
    "json_batch_scan": (batches.json_batch_scan, batches.JSON_BATCH_SCAN_SQL),
    "project_required": (batches.project_required, batches.PROJECT_REQUIRED_SQL),
    "filter_not_null": (batches.filter_not_null, batches.FILTER_NOT_NULL_SQL),
    "prepare_training_rows": (batches.prepare_training_rows, batches.PREPARE_TRAINING_ROWS_SQL),
    "row_funnel": (batches.row_funnel, batches.ROW_FUNNEL_SQL),
    "preview_tokens": (batches.preview_tokens, batches.PREVIEW_TOKENS_SQL),
    "min_rows_guard": (batches.min_rows_guard, batches.MIN_ROWS_GUARD_SQL),
    "ner_type_profile": (batches.ner_type_profile, batches.NER_TYPE_PROFILE_SQL),
    "remove_stop_words": (recipes.remove_stop_words, recipes.REMOVE_STOP_WORDS_SQL),
    "word2vec_vocabulary": (recipes.word2vec_vocabulary, recipes.WORD2VEC_VOCABULARY_SQL),
    "hashing_tf": (recipes.hashing_tf, recipes.HASHING_TF_SQL),
    "idf_by_bucket": (recipes.idf_by_bucket, recipes.IDF_BY_BUCKET_SQL),
    "tf_idf": (recipes.tf_idf, recipes.TF_IDF_SQL),
    "hash_bucket_collisions": (recipes.hash_bucket_collisions, recipes.HASH_BUCKET_COLLISIONS_SQL),
    "stream_batch_scan": (streams.stream_batch_scan, streams.STREAM_BATCH_SCAN_SQL),
    "stream_tokenize": (streams.stream_tokenize, streams.STREAM_TOKENIZE_SQL),
    "resumable_ingest": (streams.resumable_ingest, streams.RESUMABLE_INGEST_SQL),
    "stream_row_funnel": (streams.stream_row_funnel, streams.STREAM_ROW_FUNNEL_SQL),
    "ingest_recipe_stream": (streams.ingest_recipe_stream, streams.INGEST_RECIPE_STREAM_SQL),
}
SET_COLUMNS = {"tokens", "filtered"}


def _norm(value, column):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        items = [_norm(v, None) for v in value]
        return tuple(sorted(items)) if column in SET_COLUMNS else tuple(items)
    if isinstance(value, (float, np.floating)):
        return round(float(value), 6)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def _rows(records, columns):
    return sorted((tuple(_norm(r[c], c) for c in columns) for r in records), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("table_dir", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, table_dir, name):
    folder = request.getfixturevalue(table_dir)
    job, sql = CASES[name]
    cols, want = _duck(folder, sql)
    got_df = job(spark, folder)
    assert sorted(got_df.columns) == sorted(cols)
    got = [r.asDict() for r in got_df.collect()]
    assert _rows(got, cols) == _rows(want, cols)

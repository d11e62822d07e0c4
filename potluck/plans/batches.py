"""Jobs over JSON batch files: inventory, records, cleaning and training slices.

The batch-file table has one row per file (``file_path``, ``written_at``,
``body``), the same shape `sources.batch_files.read_folder` gives for a
folder of files.  Records are identified by (file_path, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.operators import slices
from potluck.plans import messages as msg_jobs
from potluck.plans.recipes import field_text_sql, ner_kind_sql, ner_tokens_sql
from potluck.session import new_work_dir, read_table
from potluck.sources import batch_files as B

PREVIEW_ROWS = 3
PREVIEW_CHARS = 70
MIN_ROWS_PER_CLUSTER = 2


class NoUsableRowsError(RuntimeError):
    """Raised when no record yields ingredient words."""


def batch_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_files")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable file: file_path, position, rec (VARIANT)."""
    return B.explode_records(batch_file_table(spark, tables_dir).select("file_path", "body"))


def compact_records(files: DataFrame, out_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write records as a columnar table clustered by file, and list unreadable files aside.

    Records are range-partitioned on file_path and sorted by (file_path,
    position), so each file's records sit together and parquet statistics
    prune by file; no directory per file is created.
    """
    recs = B.compact(B.explode_records(files))
    (recs.repartitionByRange("file_path").sortWithinPartitions("file_path", "position")
     .write.mode("errorifexists").parquet(out_dir))
    if quarantine_dir:
        B.unreadable(files).write.mode("errorifexists").parquet(quarantine_dir)
    return files.sparkSession.read.parquet(out_dir)


def compact_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batch-file records as one columnar table identified by file and position."""
    files = batch_file_table(spark, tables_dir).select("file_path", "body")
    out = new_work_dir(spark, "compacted")
    return compact_records(files, f"{out}/records", f"{out}/unreadable")


def json_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every file, tagged with its file path; fails if there are no files."""
    files = B.require_files(batch_file_table(spark, tables_dir).select("file_path", "body"))
    return B.record_columns(B.explode_records(files), ["row_no", "title", "NER", "site"]) \
        .select("file_path", "row_no", "title", "NER", "site")


def project_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's NER and descriptive fields; fails if no record has an NER key."""
    recs = B.require_field(records(spark, tables_dir), "NER")
    return B.record_columns(recs, ["title", "link", "source", "site", "NER"]) \
        .select("file_path", "position", "title", "link", "source", "site", "NER")


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose NER is present and not JSON null, NER as text."""
    recs = records(spark, tables_dir)
    ner = J.field_variant(F.col("rec"), "NER")
    kept = recs.where(ner.isNotNull() & (T.json_kind(ner) != "null"))
    return kept.select("file_path", "position", J.field_text(F.col("rec"), "NER").alias("NER"))


def usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: file_path, position, title, tokens (non-empty word sets)."""
    return B.usable_records(records(spark, tables_dir))


def persist_usable_rows(files: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the usable rows once, for every model variant to read."""
    rows = B.usable_records(B.explode_records(files))
    rows.write.mode(mode).parquet(out_dir)
    return files.sparkSession.read.parquet(out_dir)


def prepare_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable records with their word sets, written once for training."""
    files = batch_file_table(spark, tables_dir).select("file_path", "body")
    return persist_usable_rows(files, new_work_dir(spark, "training_rows"))


def cumulative_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in name order, assigned to three nested training slices."""
    files = batch_file_table(spark, tables_dir).select("file_path")
    return slices.cumulative_slices(files, "file_path")


def batch_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file with its name rank, parsed stamp and index, readability and record count."""
    # Only names, flags and counts take part in the ranking, not the bodies.
    files = B.with_records(batch_file_table(spark, tables_dir).select("file_path", "body")).select(
        "file_path", "readable", F.when(F.col("readable"), F.size("records")).alias("n_records"))
    stamp, index = B.name_parts(F.col("file_path"))
    return slices.name_ranks(files, "file_path").select(
        "file_path", "name_rank", stamp.alias("stamp"), index.alias("file_index"), "readable", "n_records")


def _per_file_counts(files: DataFrame, with_usable: bool) -> DataFrame:
    """Per file: records, records with an NER value, [usable records], readable."""
    p = B.with_records(files)
    recs = F.coalesce(F.col("records"), F.array().cast("array<variant>"))
    ners = F.transform(recs, lambda r: J.field_variant(r, "NER"))
    cols = [F.size(recs).alias("n"),
            F.size(F.filter(ners, lambda v: v.isNotNull() & (T.json_kind(v) != "null"))).alias("n_ner"),
            "readable"]
    if with_usable:
        cols.append(F.size(F.filter(ners, lambda v: v.isNotNull() & (F.size(T.tokenize_variant(v)) > 0)))
                    .alias("n_usable"))
    return p.select(*cols)


def record_counts(files: DataFrame) -> DataFrame:
    """One row: records read, records with an NER value, files read and unreadable (no cleaning)."""
    return _per_file_counts(files, False).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("n_ner"), F.lit(0)).cast("bigint").alias("rows_with_ner"),
        F.count_if(F.col("n") > 0).alias("files_read"),
        F.count_if(~F.col("readable")).alias("files_unreadable"))


def funnel(files: DataFrame) -> DataFrame:
    """One row: records read, with an NER value, usable; files read and unreadable.

    One pass over the files: each body's records are counted with
    higher-order functions over its parsed array, then one aggregation sums
    the per-file counts.
    """
    return _per_file_counts(files, True).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("n_ner"), F.lit(0)).cast("bigint").alias("rows_with_ner"),
        F.coalesce(F.sum("n_usable"), F.lit(0)).cast("bigint").alias("rows_usable"),
        F.count_if(F.col("n") > 0).alias("files_read"),
        F.count_if(~F.col("readable")).alias("files_unreadable"))


def row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read and left after cleaning; fails when no usable record remains."""
    files = batch_file_table(spark, tables_dir).select("file_path", "body")
    out = funnel(files).persist()
    if out.first()["rows_usable"] == 0:
        raise NoUsableRowsError("no record yields ingredient words; nothing to train on")
    return out


def preview_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three usable records by (file_path, position), NER cut to 70 characters."""
    recs = records(spark, tables_dir)
    u = B.with_tokens(recs).where(J.field_variant(F.col("rec"), "NER").isNotNull() & (F.size("tokens") > 0))
    ner = J.field_text(F.col("rec"), "NER")
    cut = F.when(F.char_length(ner) <= PREVIEW_CHARS, ner).otherwise(
        F.concat(F.substring(ner, 1, PREVIEW_CHARS - 3), F.lit("...")))
    top = u.select("file_path", "position", cut.alias("ner_preview"), "tokens") \
        .orderBy("file_path", "position").limit(PREVIEW_ROWS)
    return top


def min_rows_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of each variant's slice, and whether they reach twice its cluster count."""
    files = batch_file_table(spark, tables_dir).select("file_path")
    sl = slices.cumulative_slices(files, "file_path")
    rows = usable_rows(spark, tables_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    per_slice = sl.join(rows, "file_path", "left").groupBy("slice_idx").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
    variants = read_table(spark, tables_dir, "model_variants")
    out = variants.join(per_slice, variants.data_fraction_idx == per_slice.slice_idx, "left")
    return out.select("variant_id", F.col("data_fraction_idx").cast("int").alias("slice_idx"),
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      (F.col("k") * MIN_ROWS_PER_CLUSTER).cast("int").alias("min_rows"),
                      (F.coalesce("n_rows", F.lit(0)) >= F.col("k") * MIN_ROWS_PER_CLUSTER).alias("passes"))


def ner_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows without words, per JSON type of the NER field, in messages and batch files."""
    m = msg_jobs.tokenize_mixed_ner(spark, tables_dir).select(
        F.lit("messages").alias("origin"), "ner_kind", "tokens")
    recs = records(spark, tables_dir)
    ner = J.field_variant(F.col("rec"), "NER")
    b = recs.select(F.lit("batch_files").alias("origin"), T.json_kind(ner).alias("ner_kind"),
                    T.tokenize_variant(ner).alias("tokens"))
    both = m.unionByName(b)
    return both.groupBy("origin", "ner_kind").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("tokens") == 0).alias("n_empty"))


# ---------------------------------------------------------------- SQL statements (DuckDB)

CUMULATIVE_SLICES_SQL = """
with f as (select file_path, row_number() over (order by file_path) as file_rank,
                  count(*) over () as n from batch_files),
s as (select * from (values (0), (1), (2)) as t(slice_idx))
select cast(s.slice_idx as integer) as slice_idx, f.file_path, f.file_rank
from f join s on f.file_rank <= case s.slice_idx when 0 then greatest(1, n // 3)
                                               when 1 then greatest(1, (2 * n) // 3) else n end
"""

BATCH_FILE_INVENTORY_SQL = r"""
with f as (select file_path, body, regexp_extract(file_path, '[^/]*$') as name,
                  row_number() over (order by file_path) as name_rank,
                  coalesce(json_valid(body), false) as valid from batch_files),
t as (select *, case when valid then json_type(body::json) end as jt from f)
select file_path, name_rank,
       case when regexp_full_match(name, 'recipes_batch_\d{8}_\d{6}_\d+\.json')
            then strptime(regexp_extract(name, 'recipes_batch_(\d{8}_\d{6})_', 1), '%Y%m%d_%H%M%S') end as stamp,
       case when regexp_full_match(name, 'recipes_batch_\d{8}_\d{6}_\d+\.json')
            then cast(regexp_extract(name, '_(\d+)\.json$', 1) as bigint) end as file_index,
       coalesce(jt in ('ARRAY', 'OBJECT'), false) as readable,
       cast(case when jt = 'ARRAY' then json_array_length(body::json) when jt = 'OBJECT' then 1 end as integer)
         as n_records
from t
"""

BATCH_RECORDS_SQL = """
with f as (select file_path, case when coalesce(json_valid(body), false) then body end as js from batch_files),
t as (select file_path, js::json as j, json_type(js::json) as jt from f where js is not null)
select file_path, 1 as position, j as rec from t where jt = 'OBJECT'
union all
select file_path, generate_subscripts(arr, 1) as position, unnest(arr) as rec
from (select file_path, json_extract(j, '$[*]') as arr from t where jt = 'ARRAY')
"""

COMPACT_BATCH_FILES_SQL = f"""
select file_path, cast(position as integer) as position,
       {field_text_sql('rec', 'title')} as title, {field_text_sql('rec', 'link')} as link,
       {field_text_sql('rec', 'source')} as source, {field_text_sql('rec', 'site')} as site,
       case when {ner_kind_sql('rec')} in ('string', 'array') then {field_text_sql('rec', 'NER')} end as ner,
       {ner_kind_sql('rec')} as ner_kind
from ({BATCH_RECORDS_SQL})
"""

JSON_BATCH_SCAN_SQL = f"""
select file_path, {field_text_sql('rec', 'row_no')} as row_no, {field_text_sql('rec', 'title')} as title,
       {field_text_sql('rec', 'NER')} as NER, {field_text_sql('rec', 'site')} as site
from ({BATCH_RECORDS_SQL})
"""

PROJECT_REQUIRED_SQL = f"""
select file_path, cast(position as integer) as position,
       {", ".join(f"{field_text_sql('rec', c)} as {c}" for c in ["title", "link", "source", "site", "NER"])}
from ({BATCH_RECORDS_SQL})
"""

FILTER_NOT_NULL_SQL = f"""
select file_path, cast(position as integer) as position, {field_text_sql('rec', 'NER')} as NER
from ({BATCH_RECORDS_SQL}) where {ner_kind_sql('rec')} not in ('missing', 'null')
"""

_RECORD_TOKENS_SQL = f"""
select file_path, position, rec, {ner_kind_sql('rec')} as ner_kind, {ner_tokens_sql('rec')} as tokens
from ({BATCH_RECORDS_SQL})
"""

PREPARE_TRAINING_ROWS_SQL = f"""
select file_path, cast(position as integer) as position, {field_text_sql('rec', 'title')} as title, tokens
from ({_RECORD_TOKENS_SQL}) where ner_kind not in ('missing', 'null') and len(tokens) > 0
"""

ROW_FUNNEL_SQL = f"""
with r as ({_RECORD_TOKENS_SQL}),
files as (select count(*) filter (where not (coalesce(json_valid(body), false)
                                            and coalesce(json_type(case when coalesce(json_valid(body), false)
                                                                        then body end::json) in ('ARRAY', 'OBJECT'),
                                                         false))) as files_unreadable
          from batch_files)
select count(*) as rows_read,
       count(*) filter (where ner_kind not in ('missing', 'null')) as rows_with_ner,
       count(*) filter (where ner_kind not in ('missing', 'null') and len(tokens) > 0) as rows_usable,
       count(distinct file_path) as files_read,
       any_value(files.files_unreadable) as files_unreadable
from r, files
"""

PREVIEW_TOKENS_SQL = f"""
select file_path, position,
       case when length(NER) <= 70 then NER else substr(NER, 1, 67) || '...' end as ner_preview, tokens
from (select file_path, cast(position as integer) as position, {field_text_sql('rec', 'NER')} as NER, tokens
      from ({_RECORD_TOKENS_SQL}) where ner_kind not in ('missing', 'null') and len(tokens) > 0)
order by file_path, position limit 3
"""

MIN_ROWS_GUARD_SQL = f"""
with slices as ({CUMULATIVE_SLICES_SQL}),
usable as (select file_path, count(*) as n from ({PREPARE_TRAINING_ROWS_SQL}) group by file_path),
per_slice as (select slice_idx, coalesce(sum(n), 0)::bigint as n_rows
              from slices left join usable using (file_path) group by slice_idx)
select variant_id, cast(data_fraction_idx as integer) as slice_idx, coalesce(n_rows, 0)::bigint as n_rows,
       cast(2 * k as integer) as min_rows, coalesce(n_rows, 0) >= 2 * k as passes
from model_variants left join per_slice on per_slice.slice_idx = model_variants.data_fraction_idx
"""

NER_TYPE_PROFILE_SQL = f"""
select origin, ner_kind, count(*) as n_rows, count(*) filter (where len(tokens) = 0) as n_empty
from (select 'messages' as origin, ner_kind, tokens from ({msg_jobs.TOKENIZE_MIXED_NER_SQL})
      union all
      select 'batch_files' as origin, ner_kind, tokens from ({_RECORD_TOKENS_SQL}))
group by origin, ner_kind
"""

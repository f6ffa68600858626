"""The scheduled batch and the app's table jobs, stage by stage.

Each stage reads only what earlier stages wrote to the namespace
(``Lakehouse``) and writes whole tables through staged replacements, so a
rerun with no new input leaves every table as it was:

    bronze_load -> silver_clean -> gold_model -> governance_apply -> analysis_views

Governance lives outside the governed tables: the policy table, the tag table
and two SQL functions bound to a reader (``email_for_reader`` and
``region_for_reader``). A rebuild of ``dim_user`` therefore keeps its masks
and filter. Until a reader is bound the functions fail closed: nothing is
visible and every email is masked.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quizlake.operators import accuracy as acc
from quizlake.operators import clean, governance as gov, model, quiz
from quizlake.operators.layout import clustered
from quizlake.plans import defaults as D
from quizlake.session import cut_lineage
from quizlake.sources import landing
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.csv_records import RECORDS, file_lines, file_records, inferred_types, text_records
from quizlake.sources.inputs import BRONZE_TABLE_OF, INPUT_SCHEMAS
from quizlake.streaming import live

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name STRING, files_added BIGINT, rows_added BIGINT, rows_total BIGINT"
HISTORY_SCHEMA = "source_file STRING, table_name STRING, loaded_at TIMESTAMP"
POLICY_SCHEMA = "principal STRING, pii_access BOOLEAN, allowed_region STRING"
TAGS_SCHEMA = ("catalog_name STRING, schema_name STRING, table_name STRING, column_name STRING, "
               "tag_name STRING, tag_value STRING")
GRANTS_SCHEMA = ("change_id BIGINT, action STRING, privilege STRING, securable_type STRING, "
                 "catalog_name STRING, schema_name STRING, table_name STRING, principal STRING, "
                 "changed_at TIMESTAMP")
FACT_LAYOUT_KEYS = ["domain", "user_id"]
SILVER_TABLES = ["silver_users", "silver_questions", "silver_attempts", "silver_access_control"]


def _spark_pct(c: str, n: str) -> str:
    """Spark SQL text of the exact half-up percentage (see ``pct_half_up_1dp``)."""
    return (f"CASE WHEN {n} > 0 AND {c} IS NOT NULL "
            f"THEN CAST((2000 * {c} + {n}) div (2 * {n}) AS DOUBLE) / 10 END")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ------------------------------------------------------------------ bronze

def settled_history(lh: Lakehouse, tables: Iterable[str]) -> DataFrame:
    """The load history, with what a stopped run loaded but had no time to enter.

    Every load keeps its list of files beside its rows, so the last one of each table tells.
    """
    lh.ensure("load_history", HISTORY_SCHEMA)
    for table in tables:
        last = lh.last_load(table) if lh.exists(table) else None
        if last:
            missing = last[1].join(lh.read("load_history"), ["source_file", "table_name"], "left_anti")
            if not missing.isEmpty():
                lh.append(cut_lineage(missing), "load_history")
    return lh.read("load_history")


def load_rows(lh: Lakehouse, table: str, rows: DataFrame, files: DataFrame, loaded_at: dt.datetime | None) -> None:
    """Append ``rows`` to a raw table and record their ``files`` as loaded, in one commit."""
    record = cut_lineage(landing.record_loads(files, table, loaded_at or _now()))
    lh.load(rows, table, record)
    lh.append(record, "load_history")


def bronze_load(lh: Lakehouse, landed: Mapping[str, DataFrame],
                loaded_at: dt.datetime | None = None,
                force_files: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Append each raw table's new landed files and record them as loaded.

    A raw table is created empty from its first file's columns when absent;
    columns that later files add are added to the table first. Returns the
    load report (files and rows added, rows landed) computed before loading.
    ``force_files`` maps a table to a DataFrame of ``source_file`` paths to
    load again whether or not they were loaded before (nothing is replaced).
    A run that stops halfway can be repeated: no file is loaded twice.
    """
    spark = lh.spark
    history = settled_history(lh, landed)
    report = spark.createDataFrame(landing.load_report(landed, history).collect(), REPORT_SCHEMA)
    for table, rows in landed.items():
        if force_files and table in force_files:
            chosen = rows.select("source_file").join(force_files[table].select("source_file"),
                                                     "source_file", "left_semi")
        else:
            chosen = landing.new_file_rows(rows.select("source_file"), history, table)
        new_files = cut_lineage(chosen.distinct())
        new_rows = rows.join(new_files, "source_file", "left_semi")
        types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
        if not lh.exists(table):
            first = [r.column_name for r in
                     landing.first_file_columns(rows, [c for c in rows.columns if c != "source_file"])
                     .orderBy("ordinal").collect()]
            lh.ensure(table, ", ".join(f"`{c}` {types[c]}" for c in first + ["source_file"]))
        have = set(lh.read(table).columns)
        missing = [c for c in rows.columns if c not in have]
        if missing:
            present = new_rows.agg(*[F.max(F.col(c).isNotNull().cast("int")).alias(c)
                                     for c in missing]).collect()[0]
            lh.add_columns(table, [(c, types[c]) for c in missing if present[c]])
        if not new_files.isEmpty():
            load_rows(lh, table, new_rows, new_files, loaded_at)
    return report


def create_raw_table(lh: Lakehouse, table: str, columns: Sequence[str], types: Mapping[str, str]) -> bool:
    """Create a raw table empty, with a file's columns and source_file, if absent. True if created."""
    return lh.ensure(table, ", ".join(f"`{c}` {types.get(c, 'string')}" for c in [*columns, "source_file"]))


def load_records(lh: Lakehouse, records: DataFrame, types: Mapping[str, Mapping[str, str]],
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the records of new CSV files to the raw tables that ``types`` lists.

    A raw table starts with its first file's columns and gains those that later files bring.
    ``types`` gives each table's known column types; a new column unknown to it gets the
    narrowest type that fits its values. Returns files and rows added and the rows each table then holds.
    """
    records = cut_lineage(records)
    headers = records.where("line = 0")
    names = {r.table_name: r for r in headers.groupBy("table_name").agg(
        F.min_by(F.map_keys("fields"), "source_file").alias("first"), F.count("*").alias("files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("fields"))))).alias("all")).collect()}
    unknown = {c for table, found in names.items() for c in found["all"] if c not in types[table]}
    inferred = {(r.table_name, r.column_name): r.data_type for r in inferred_types(records).collect()} if unknown else {}
    report = []
    for table, known in types.items():
        added = 0
        if table in names:
            found = names[table]
            kinds = {c: known.get(c) or inferred[table, c] for c in found["all"]}
            create_raw_table(lh, table, found.first, kinds)
            have = {f.name: f.dataType.simpleString() for f in lh.read(table).schema}
            lh.add_columns(table, [(c, kinds[c]) for c in found["all"] if c not in have])
            rows = landing.typed_columns(records.where(F.col("table_name") == table), found["all"], kinds | have)
            counted = Observation("rows added")
            load_rows(lh, table, rows.observe(counted, F.count(F.lit(1)).alias("rows")),
                      headers.where(F.col("table_name") == table), loaded_at)
            added = int(counted.get["rows"])
        report.append((table, names[table].files if table in names else 0, added,
                       lh.read(table).count() if lh.exists(table) else 0))
    return lh.spark.createDataFrame(report, REPORT_SCHEMA)


def load_landing_folder(lh: Lakehouse, table: str, paths: list[str], types: Mapping[str, str],
                        physical_root: str | None = None, logical_root: str | None = None,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load new CSV files of one kind from a landing folder into a raw table.

    Only files the load history does not list are read. Returns one report row: table, files
    and rows added, and rows the table then holds.
    """
    new = landing.new_landed_files(lh.spark, paths, settled_history(lh, [table]), table, physical_root, logical_root)
    records = lh.spark.createDataFrame([], RECORDS)
    if new:
        records = file_records(file_lines(lh.spark.read, [f for f, _ in new]),
                               landing.relocate(F.col("file"), physical_root, logical_root), F.lit(table))
    return load_records(lh, records, {table: types}, loaded_at)


def stream_landing_folder(lh: Lakehouse, table: str, folder: str, pattern: str, types: Mapping[str, str], checkpoint: str,
                          max_files_per_trigger: int = 1000, physical_root: str | None = None,
                          logical_root: str | None = None) -> DataFrame:
    """Load the CSV files that arrived since the last run into a raw table of fixed columns, then stop.

    Only files matching ``pattern`` are read, as a landing folder may hold other kinds. Columns are
    matched by name; those not in ``types`` are left out. The checkpoint tells which files are new. A
    micro-batch that a stopped run repeats adds nothing, because the load history has its files.
    """
    create_raw_table(lh, table, list(types), types)

    def load(lines: DataFrame, batch_id: int) -> None:
        records = file_records(lines, landing.relocate(F.col("file"), physical_root, logical_root), F.lit(table))
        done = landing.loaded_files(settled_history(lh, [table]), table)
        load_records(lh, records.join(done, "source_file", "left_anti")
                     .withColumn("fields", F.map_filter("fields", lambda name, _: name.isin(list(types)))), {table: types})

    reader = lh.spark.readStream.option("pathGlobFilter", pattern).option("maxFilesPerTrigger", str(max_files_per_trigger))
    (file_lines(reader, folder).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return lh.read(table)


def load_csv(lh: Lakehouse, files: DataFrame | str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Parse and append the CSV files not loaded before, for all raw tables at once; the load report.

    ``files`` is a landing folder, or a DataFrame with source_file, table_name and content. A raw
    table also gets the columns that its cleaning reads, should no file have them.
    """
    done = settled_history(lh, BRONZE_TABLE_OF.values()).select("source_file", "table_name").distinct()
    records = (landing.folder_records(lh.spark, files, done) if isinstance(files, str)
               else text_records(files.join(done, ["source_file", "table_name"], "left_anti")))
    types = {table: {f.name: f.dataType.simpleString() for f in StructType.fromDDL(INPUT_SCHEMAS[name])}
             for name, table in BRONZE_TABLE_OF.items()}
    report = load_records(lh, records, types, loaded_at)
    for table, known in types.items():
        create_raw_table(lh, table, [], {})
        have = lh.read(table).columns
        lh.add_columns(table, [(c, kind) for c, kind in known.items() if c not in have])
    return report


def csv_to_report(lh: Lakehouse, files: DataFrame | str, reader: str) -> DataFrame:
    """From landed CSV files to the domains ranked from the weakest, in one call.

    ``files`` is as in :func:`load_csv`. A later call loads only new files.
    """
    log.info("csv load: %s", load_csv(lh, files).collect())
    log.info("silver rows: %s", silver_clean(lh).collect())
    gold_model(lh)
    rebuild_policy(lh)
    analysis_views(lh, reader)
    return acc.domains_weakest_first(lh.read("v_domain_summary"))


# ------------------------------------------------------------------ silver

def silver_clean(lh: Lakehouse, bronze: Mapping[str, DataFrame] | None = None,
                 lenient: bool = False) -> DataFrame:
    """Rebuild the four cleaned tables and report their row counts.

    ``bronze`` defaults to the namespace's raw tables. Casts are strict (bad
    text fails the job) unless ``lenient`` is set.
    """
    raw = bronze or {t: lh.read(t) for t in BRONZE_TABLE_OF.values()}
    built = {
        "silver_users": clean.clean_users(raw["bronze_users"], lenient),
        "silver_questions": clean.clean_questions(raw["bronze_questions"], lenient),
        "silver_attempts": clean.clean_attempts(raw["bronze_attempts"], lenient),
        "silver_access_control": clean.clean_access_control(raw["bronze_access_control"], lenient),
    }
    for table, df in built.items():
        lh.replace(df, table)
    return table_counts(lh, SILVER_TABLES)


def table_counts(lh: Lakehouse, tables: list[str]) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [lh.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------------- gold

def gold_model(lh: Lakehouse) -> DataFrame:
    """Rebuild dimensions, the clustered fact table and the learner-domain aggregate.

    Returns accuracy by domain rolled up from ``agg_domain_accuracy``, lowest
    first. Also registers ``v_attempt_enriched`` over the governed users, who
    stay hidden until a reader is bound.
    """
    lh.replace(lh.read("silver_users"), "dim_user")
    lh.replace(lh.read("silver_questions"), "dim_question")
    fact = model.fact_attempt(lh.read("silver_attempts"), lh.read("dim_question"))
    lh.replace(clustered(fact, FACT_LAYOUT_KEYS, ["attempt_id"]), "fact_attempt")
    lh.replace(acc.user_domain_accuracy(lh.read("fact_attempt")), "agg_domain_accuracy")
    if not (lh.spark.catalog.functionExists(f"{lh.database}.region_for_reader")):
        bind_policy_functions(lh, None)
    register_view(lh, "v_attempt_enriched")
    return acc.domain_rollup(lh.read("agg_domain_accuracy"))


def refresh_accuracy(lh: Lakehouse, landed: DataFrame) -> DataFrame:
    """Bring ``agg_domain_accuracy`` up to date with new answer files; the learner-domain rows that changed.

    Only new files are cleaned. They are merged into ``silver_attempts``, where the
    earliest landing of an answer id stays, and accuracy is recomputed for the learners
    they touch. Files are recorded as loaded last, so a run that stops halfway is repeated.
    """
    new = cut_lineage(clean.clean_attempts(landing.new_file_rows(landed, lh.read("load_history"), "bronze_attempts")))
    stored, ids = lh.read("silver_attempts"), new.select("attempt_id")
    earlier = stored.join(ids, "attempt_id", "left_semi")
    learners = cut_lineage(earlier.select("user_id").unionByName(new.select("user_id")).distinct())
    merged = stored.join(ids, "attempt_id", "left_anti").unionByName(clean.clean_attempts(earlier.unionByName(new)))
    attempts = lh.replace(merged, "silver_attempts")
    old = lh.read("agg_domain_accuracy")
    after = cut_lineage(acc.user_domain_accuracy(model.fact_attempt(
        attempts.join(learners, "user_id", "left_semi"), lh.read("dim_question"))))
    changes = cut_lineage(acc.accuracy_changes(old.join(learners, "user_id", "left_semi"), after))
    lh.replace(old.join(learners, "user_id", "left_anti").unionByName(after), "agg_domain_accuracy")
    bronze_load(lh, {"bronze_attempts": landed})
    return changes


# -------------------------------------------------------------- governance

def bind_policy_functions(lh: Lakehouse, reader: str | None,
                          catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> dict[str, list[str]]:
    """(Re)bind the mask and filter SQL functions, and the governed views, to a reader.

    With ``reader`` None nothing is visible and every email is masked. Every table
    with text columns tagged as email addresses gets a view ``<table>_governed`` that
    masks them; ``dim_user`` always gets one, which also filters by region. Returns
    the masked columns of each table.
    """
    lh.ensure("access_policy", POLICY_SCHEMA)
    lh.ensure("column_tags", TAGS_SCHEMA)
    mask, visible = gov.define_reader_functions(lh.spark, lh.name("access_policy"), reader,
                                                lh.name("email_for_reader"), lh.name("region_for_reader"))
    tagged: dict[str, set[str]] = {"dim_user": set()}
    for tag in gov.tagged_columns(lh.read("column_tags"), catalog, schema, gov.EMAIL_TAG).collect():
        tagged.setdefault(tag.table_name, set()).add(tag.column_name)
    masked = {}
    for table in sorted(tagged.keys() & lh.tables()):
        fields = lh.read(table).schema.fields
        masked[table] = [f.name for f in fields if f.name in tagged[table] and f.dataType == StringType()]
        if masked[table] or table == "dim_user":
            cols = ", ".join(f"{mask}(`{f.name}`) AS `{f.name}`" if f.name in masked[table] else f"`{f.name}`" for f in fields)
            rows = f" WHERE {visible}(region)" if table == "dim_user" else ""
            lh.view(f"{table}_governed", f"SELECT {cols} FROM {lh.name(table)}{rows}")
    return masked


def masked_values(lh: Lakehouse, reader: str, catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """Every value that the reader sees in a tagged column of any table, with its number of rows."""
    report = lh.spark.createDataFrame([], "table_name STRING, column_name STRING, value STRING, rows BIGINT")
    for table, columns in bind_policy_functions(lh, reader, catalog, schema).items():
        for column in columns:
            shown = lh.read(f"{table}_governed").groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
            report = report.unionByName(shown.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                                     "value", "rows"))
    return report


def _seed_if_empty(lh: Lakehouse, table: str, schema: str, rows: DataFrame) -> None:
    """Create ``table`` if needed and fill it from ``rows`` while it holds nothing."""
    lh.ensure(table, schema)
    if lh.read(table).isEmpty():
        lh.append(rows, table)


def rebuild_policy(lh: Lakehouse) -> DataFrame:
    """Rebuild the policy from the cleaned rules; a principal with edits has only those."""
    lh.ensure("policy_edits", POLICY_SCHEMA)
    edits = lh.read("policy_edits")
    rules = gov.policy_table(lh.read("silver_access_control")).join(edits.select("principal"), "principal", "left_anti")
    return lh.replace(rules.select(*gov.POLICY_COLUMNS).unionByName(edits), "access_policy")


def edit_policy(lh: Lakehouse, principal: str, pii_access: bool, allowed_region: str) -> DataFrame:
    """Set one principal's policy by hand; later runs keep it over the landed rules."""
    lh.ensure("policy_edits", POLICY_SCHEMA)
    lh.replace(gov.replace_by_key(lh.read("policy_edits"), principal, pii_access, allowed_region), "policy_edits")
    return rebuild_policy(lh)


def governance_apply(lh: Lakehouse, runner: str, region: str, tags: DataFrame | None = None,
                     catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """Give the runner a policy row, bind filter and mask, tag the email column.

    The policy table is rebuilt from ``silver_access_control`` and the edits
    kept in ``policy_edits``, so new and changed rules take effect on every
    run. The runner's row is (runner, false, region). Returns the runner's governed read of ``dim_user``.
    Any failure to bind the filter stops the job (fail closed).
    """
    edit_policy(lh, runner, False, region)
    if tags is not None:
        _seed_if_empty(lh, "column_tags", TAGS_SCHEMA, tags.select(*gov.TAG_COLUMNS))
    lh.replace(gov.set_tag(lh.read("column_tags"), catalog, schema, "dim_user", "email",
                           gov.EMAIL_TAG, ""), "column_tags")
    lh.replace(gov.set_tag(lh.read("column_tags"), catalog, schema, "dim_user", None,
                           gov.CERTIFICATION_TAG, "certified"), "column_tags")
    listed = gov.tagged_columns(lh.read("column_tags"), catalog, schema, gov.EMAIL_TAG).collect()
    log.info("email-tagged columns: %s", [(r.table_name, r.column_name) for r in listed])
    bind_policy_functions(lh, runner, catalog, schema)
    governed = gov.governed_read(lh.read("dim_user"), gov.reader_rows(lh.read("access_policy"), runner),
                                 lh.read("column_tags"), catalog, schema, "dim_user")
    return governed.select("user_id", "display_name", "email", "region")


# ------------------------------------------------------------------- views

#: What each reporting view reads: tables, and views registered before it.
VIEW_READS = {
    "v_all_attempts": ["fact_attempt", "app_attempts"],
    "v_domain_summary": ["v_all_attempts"],
    "v_hard_questions": ["v_all_attempts", "dim_question"],
    "v_region_summary": ["fact_attempt", "dim_user_governed"],
    "v_attempt_enriched": ["fact_attempt", "dim_user_governed"],
}


def register_view(lh: Lakehouse, name: str, min_attempts: int = D.MIN_ATTEMPTS) -> DataFrame:
    """Register one reporting view; everything in its ``VIEW_READS`` must exist."""
    table = {t: lh.name(t) for t in {t for reads in VIEW_READS.values() for t in reads}}
    return lh.view(name, {
        "v_all_attempts": f"""
            SELECT 'seed' AS source, CAST(user_id AS STRING) AS actor, question_id, domain, is_correct,
                   mode, answered_at FROM {table['fact_attempt']}
            UNION ALL
            SELECT 'app' AS source, principal AS actor, question_id, domain,
                   is_correct <> 0 AS is_correct, mode, answered_at FROM {table['app_attempts']}""",
        "v_domain_summary": f"""
            SELECT domain, attempts, correct, {_spark_pct('correct', 'answered')} AS accuracy_pct
            FROM (SELECT domain, count(*) AS attempts, count(is_correct) AS answered,
                         CAST(sum(CAST(is_correct AS INT)) AS BIGINT) AS correct
                  FROM {table['v_all_attempts']} GROUP BY domain) g""",
        "v_hard_questions": f"""
            SELECT question_id, domain, question, attempts, {_spark_pct('c', 'n')} AS accuracy_pct
            FROM (SELECT a.question_id, a.domain, q.question, sum(attempts) AS attempts, sum(n) AS n, sum(c) AS c
                  FROM (SELECT question_id, domain, count(*) AS attempts, count(is_correct) AS n,
                               count_if(is_correct) AS c
                        FROM {table['v_all_attempts']} GROUP BY question_id, domain) a JOIN {table['dim_question']} q
                    ON a.question_id = q.question_id
                  GROUP BY a.question_id, a.domain, q.question) g
            WHERE attempts >= {int(min_attempts)}""",
        "v_region_summary": f"""
            SELECT region, attempts, {_spark_pct('c', 'n')} AS accuracy_pct
            FROM (SELECT u.region, sum(attempts) AS attempts, sum(n) AS n, sum(c) AS c
                  FROM (SELECT user_id, count(*) AS attempts, count(is_correct) AS n, count_if(is_correct) AS c
                        FROM {table['fact_attempt']} GROUP BY user_id) f JOIN {table['dim_user_governed']} u
                    ON f.user_id = u.user_id
                  GROUP BY u.region) g""",
        "v_attempt_enriched": f"""
            SELECT f.attempt_id, f.user_id, u.display_name, u.email, u.region, u.department,
                   f.question_id, f.domain, f.is_correct, f.mode, f.answered_at
            FROM {table['fact_attempt']} f JOIN {table['dim_user_governed']} u
              ON f.user_id = u.user_id""",
    }[name])


def analysis_views(lh: Lakehouse, reader: str, min_attempts: int = D.MIN_ATTEMPTS) -> DataFrame:
    """Register all reporting views over history plus live answers.

    ``v_region_summary`` and ``v_attempt_enriched`` show what ``reader`` may see. Views are SQL
    text, re-resolved on every read. Returns the answer count per source, read through the views.
    """
    lh.ensure("app_attempts", model.APP_ATTEMPTS_SCHEMA)
    bind_policy_functions(lh, reader)
    for name in VIEW_READS:
        register_view(lh, name, min_attempts)
    return acc.source_counts(lh.read("v_all_attempts"))


# ---------------------------------------------------------------- app side

def app_tables_load(lh: Lakehouse, question_bank: DataFrame, app_principal: str = "app-service",
                    catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """Load the app's question bank and make sure the live answer table exists.

    ``questions_app`` is replaced; ``app_attempts`` is created only when
    absent, keeping its rows. The app principal is granted read on the bank
    and modify on the answers (recorded in ``privilege_grants``).
    """
    lh.replace(clean.app_question_bank(question_bank), "questions_app")
    lh.ensure("app_attempts", model.APP_ATTEMPTS_SCHEMA)
    grant_table_access(lh, app_principal, catalog, schema,
                       [("SELECT", "questions_app"), ("MODIFY", "app_attempts")])
    return table_counts(lh, ["questions_app", "app_attempts"])


def grant_table_access(lh: Lakehouse, principal: str, catalog: str, schema: str,
                       grants: list[tuple[str, str]]) -> None:
    """Record table grants (and the catalog and schema use they need) if not yet held."""
    spark = lh.spark
    lh.ensure("privilege_grants", GRANTS_SCHEMA)
    wanted = [("USE CATALOG", "CATALOG", None, None), ("USE SCHEMA", "SCHEMA", schema, None)]
    wanted += [(p, "TABLE", schema, t) for p, t in grants]
    held = {(r.privilege, r.securable_type, r.catalog_name, r.schema_name, r.table_name)
            for r in gov.effective_privileges_held(lh.read("privilege_grants"))
            .where(F.col("principal") == principal).collect()}
    todo = [w for w in wanted if (w[0], w[1], catalog, w[2], w[3]) not in held]
    if not todo:
        return
    start = lh.read("privilege_grants").agg(F.coalesce(F.max("change_id"), F.lit(0))).collect()[0][0]
    now = _now()
    rows = [(int(start) + i + 1, "GRANT", p, s, catalog, sch, t, principal, now)
            for i, (p, s, sch, t) in enumerate(todo)]
    lh.append(spark.createDataFrame(rows, GRANTS_SCHEMA), "privilege_grants")


def save_graded_answers(lh: Lakehouse, responses: DataFrame, sessions: DataFrame,
                        now: dt.datetime | str, graded: DataFrame | None = None) -> DataFrame:
    """Append graded answers not saved before to ``app_attempts`` in one append.

    Returns the appended rows (materialised before the append, so they do
    not change once the table holds them).
    """
    graded = graded if graded is not None else quiz.grade_answers(responses, lh.read("questions_app"))
    lh.ensure("app_attempts", model.APP_ATTEMPTS_SCHEMA)
    to_save = cut_lineage(quiz.attempts_to_save(graded, sessions, lh.read("app_attempts"), now))
    lh.append(to_save, "app_attempts")
    return to_save


def quiz_round_save(lh: Lakehouse, responses: DataFrame, sessions: DataFrame,
                    now: dt.datetime | str) -> DataFrame:
    """Grade submitted rounds, save their answers once as live attempts, return scores."""
    graded = cut_lineage(quiz.grade_answers(responses, lh.read("questions_app")))
    save_graded_answers(lh, responses, sessions, now, graded)
    return quiz.session_score(graded)


def live_metrics_refresh(lh: Lakehouse, live_stream: DataFrame, checkpoint_root: str) -> DataFrame:
    """Drain new live answers through the gate and rewrite ``mv_domain_accuracy``."""
    return live.refresh_live_metrics(lh, live_stream, lh.read("fact_attempt"), checkpoint_root)


# ----------------------------------------------------------------- the job

def nightly_batch_refresh(lh: Lakehouse, landed: Mapping[str, DataFrame], runner: str,
                          region: str, tags: DataFrame | None = None,
                          question_bank: DataFrame | None = None) -> DataFrame:
    """Landing files to raw, cleaned, modelled and governed tables, then the weakest-domain report."""
    report = bronze_load(lh, landed)
    log.info("bronze load: %s", report.collect())
    log.info("silver rows: %s", silver_clean(lh).collect())
    gold_model(lh)
    governance_apply(lh, runner, region, tags)
    if question_bank is not None:
        app_tables_load(lh, question_bank)
    lh.ensure("app_attempts", model.APP_ATTEMPTS_SCHEMA)
    analysis_views(lh, runner)
    tables = [*BRONZE_TABLE_OF.values(), *SILVER_TABLES, "dim_user", "dim_question", "fact_attempt",
              "agg_domain_accuracy", "access_policy", "column_tags", "app_attempts", "load_history"]
    log.info("table rows after the batch: %s",
             {r.table_name: r.rows for r in table_counts(lh, tables).collect()})
    return acc.domains_weakest_first(lh.read("v_domain_summary"))

"""Policy-driven reads: row filters, column masks, tags, groups and grants.

A reader's entitlements are the policy rows whose principal equals the
reader exactly. Several rows are OR-ed; a reader without rows sees nothing
and has no PII access (fail closed).

The filter and the mask are built as plan-time subqueries over the policy
table, not as values collected to the driver: the region test is an
existence join against the reader's (tiny) allowed-region list and the PII
flag is a one-row scalar subquery, so a policy edit changes the next read of
the same plan.

A governed DataFrame is not a security boundary: anyone holding the session
can read the raw tables, and predicates added on top may be evaluated below
the filter. Share governed results with untrusted readers as written tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quizlake.functions.text import mask_at_level, mask_phone, mask_ssn, normalize_text, redact_email
from quizlake.operators.ranking import rank_small
from quizlake.session import cut_lineage

EMAIL_TAG = "class.email_address"
PHONE_TAG = "class.phone_number"
SSN_TAG = "class.ssn"
CERTIFICATION_TAG = "system.certification_status"
ALL_REGIONS = "ALL"
#: An email address somewhere in a value; what surrounds it doesn't matter.
EMAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}"

POLICY_COLUMNS = ["principal", "pii_access", "allowed_region"]
TAG_COLUMNS = ["catalog_name", "schema_name", "table_name", "column_name", "tag_name", "tag_value"]


# ---------------------------------------------------------------- policy rows

def policy_table(clean_rules: DataFrame) -> DataFrame:
    """The reader policy table seeded from cleaned access rules."""
    return clean_rules.select(F.col("principal_email").alias("principal"), "pii_access",
                              "allowed_region")


def reader_rows(policy: DataFrame, reader: str) -> DataFrame:
    """Policy rows of one reader (exact principal match)."""
    return policy.where(F.col("principal") == F.lit(reader))


def pii_clear(reader_policy: DataFrame) -> Column:
    """Scalar: true when any of the reader's rows grants PII access (null is false)."""
    return reader_policy.agg(
        F.coalesce(F.bool_or(F.coalesce(F.col("pii_access"), F.lit(False))), F.lit(False))
    ).scalar()


def region_visible(region: Column, reader_policy: DataFrame) -> Column:
    """True when a reader row allows ``'ALL'`` or exactly this region.

    A null region is visible only under ``'ALL'``. The region list becomes an
    existence join against the reader's few allowed regions, broadcast by AQE.
    """
    sees_all = reader_policy.where(F.col("allowed_region") == F.lit(ALL_REGIONS)).exists()
    allowed = reader_policy.where(F.col("allowed_region").isNotNull()).select("allowed_region")
    return sees_all | F.coalesce(region.isin(allowed), F.lit(False))


def row_filter(users: DataFrame, reader_policy: DataFrame, region_col: str = "region") -> DataFrame:
    """Rows whose region the reader may see; each row at most once."""
    return users.where(region_visible(F.col(region_col), reader_policy))


def mask_columns(df: DataFrame, masks: Mapping[str, callable], clear: Column) -> DataFrame:
    """Replace each named column by its mask unless ``clear`` holds."""
    if not masks:
        return df
    return df.withColumns({c: F.when(clear, F.col(c)).otherwise(m(F.col(c)))
                           for c, m in masks.items() if c in df.columns})


def mask_email(users: DataFrame, reader_policy: DataFrame, column: str = "email") -> DataFrame:
    """Emails redacted unless the reader has PII access; no rows removed."""
    return mask_columns(users, {column: redact_email}, pii_clear(reader_policy))


# ------------------------------------------------------------------- tags

def tagged_column_names(tags: DataFrame, catalog: str, schema: str, table: str,
                        tag: str) -> list[str]:
    """Column names carrying ``tag`` on one table (exact, case-sensitive match).

    Tags are catalog metadata, so this small list is read on the driver each
    time a governed plan is built: a tag added later masks on the next read.
    """
    rows = (tags.where((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema)
                       & (F.col("table_name") == table) & (F.col("tag_name") == tag)
                       & F.col("column_name").isNotNull())
                .select("column_name").distinct().collect())
    return sorted(r.column_name for r in rows)


def tag_masking(df: DataFrame, reader_policy: DataFrame, tags: DataFrame, catalog: str,
                schema: str, table: str, tag_masks: Mapping[str, callable] | None = None
                ) -> DataFrame:
    """Mask every column of ``table`` tagged with a masked tag, for one reader."""
    tag_masks = tag_masks or {EMAIL_TAG: redact_email}
    masks = {}
    for tag, mask in tag_masks.items():
        for column in tagged_column_names(tags, catalog, schema, table, tag):
            masks[column] = mask
    return mask_columns(df, masks, pii_clear(reader_policy))


def governed_read(users: DataFrame, reader_policy: DataFrame, tags: DataFrame, catalog: str,
                  schema: str, table: str = "dim_user") -> DataFrame:
    """A table as one reader sees it: region filter first, then tagged masks."""
    return tag_masking(row_filter(users, reader_policy), reader_policy, tags, catalog, schema,
                       table)


def multi_pii_masks(rows: DataFrame, reader_policy: DataFrame, tags: DataFrame, catalog: str,
                    schema: str, table: str) -> DataFrame:
    """Email, phone and social security number columns masked by their tags, each with its own mask."""
    return tag_masking(rows, reader_policy, tags, catalog, schema, table,
                       {EMAIL_TAG: redact_email, PHONE_TAG: mask_phone, SSN_TAG: mask_ssn})


def email_columns(tables: Mapping[str, DataFrame], tags: DataFrame, catalog: str, schema: str) -> DataFrame:
    """Columns that hold email addresses, fields of structs included, and whether a tag covers them.

    Every table is read once; a few counts per column are all that is combined.
    """
    found = []
    for table, rows in tables.items():
        names = [n for f in rows.schema for n in ([f"{f.name}.{g.name}" for g in f.dataType if g.dataType == StringType()]
                                                  if isinstance(f.dataType, StructType) else [f.name] * (f.dataType == StringType()))]
        counts = rows.agg(F.array(*[F.struct(F.lit(n).alias("column_name"), F.count_if(F.coalesce(F.col(n).rlike(EMAIL), F.lit(False)))
                                             .alias("email_rows")) for n in names]).alias("found"))
        found.append(counts.select(F.lit(table).alias("table_name"), F.inline("found")).where("email_rows > 0"))
    tagged = tags.where((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema) & (F.col("tag_name") == EMAIL_TAG)).select(
        "table_name", "column_name", F.lit(True).alias("tagged")).distinct()
    return (reduce(DataFrame.unionByName, found).join(tagged, ["table_name", "column_name"], "left")
            .withColumn("tagged", F.coalesce("tagged", F.lit(False))))


def mask_levels(users: DataFrame, reader_policy: DataFrame, level: str,
                column: str = "email") -> DataFrame:
    """Visible rows with ``column`` shown at a masking level: none, partial or full."""
    return row_filter(users, reader_policy).withColumn(column, mask_at_level(F.col(column), level))


def multi_attribute_filter(users: DataFrame, reader_policy: DataFrame, department: str) -> DataFrame:
    """Region policy and, in addition, an exact department match."""
    return row_filter(users, reader_policy).where(F.col("department") == F.lit(department))


def tagged_columns(tags: DataFrame, catalog: str, schema: str, tag: str) -> DataFrame:
    """Columns carrying ``tag`` in one schema, numbered by (table, column) code point order."""
    hits = tags.where((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema)
                      & (F.col("tag_name") == tag) & F.col("column_name").isNotNull())
    return rank_small(hits.select(*TAG_COLUMNS),
                      [F.col("table_name").asc(), F.col("column_name").asc(),
                       F.col("tag_value").asc_nulls_first()], "position")


def set_tag(tags: DataFrame, catalog: str, schema: str, table: str, column: str | None,
            tag: str, value: str | None) -> DataFrame:
    """Set a tag on a column (or on the table when ``column`` is None), replacing it."""
    spark = tags.sparkSession
    same = ((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema)
            & (F.col("table_name") == table) & F.col("column_name").eqNullSafe(F.lit(column))
            & (F.col("tag_name") == tag))
    new = spark.createDataFrame([(catalog, schema, table, column, tag, value)],
                                ", ".join(f"{c} string" for c in TAG_COLUMNS))
    return tags.where(~same).select(*TAG_COLUMNS).unionByName(new)


# ------------------------------------------------------------ policy edits

def replace_by_key(policy: DataFrame, principal: str, pii_access: bool,
                   allowed_region: str) -> DataFrame:
    """All rows of ``principal`` replaced by one new row; others unchanged."""
    new = policy.sparkSession.createDataFrame(
        [(principal, pii_access, allowed_region)],
        "principal string, pii_access boolean, allowed_region string")
    return (policy.where(~F.col("principal").eqNullSafe(F.lit(principal)))
                  .select(*POLICY_COLUMNS).unionByName(new))


def update_where(policy: DataFrame, principal: str, pii_access: bool,
                 allowed_region: str) -> DataFrame:
    """Set PII flag and region on the rows of ``principal``; row count unchanged."""
    hit = F.col("principal").eqNullSafe(F.lit(principal))
    return policy.select(
        "principal",
        F.when(hit, F.lit(pii_access)).otherwise(F.col("pii_access")).alias("pii_access"),
        F.when(hit, F.lit(allowed_region)).otherwise(F.col("allowed_region")).alias("allowed_region"))


# ----------------------------------------------------------- groups, grants

def group_policy(clean_rules: DataFrame, members: DataFrame) -> DataFrame:
    """Each principal's effective policy rows: direct rules plus its groups' rules."""
    policy = policy_table(clean_rules)
    member_of = members.select(normalize_text(F.col("principal")).alias("member"),
                               normalize_text(F.col("group_name")).alias("group_name")).distinct()
    via_group = (member_of.join(policy, member_of.group_name == policy.principal)
                 .select(F.col("member").alias("principal"), "allowed_region", "pii_access"))
    return (policy.select("principal", "allowed_region", "pii_access")
            .unionByName(via_group).distinct())


def reader_visibility(effective: DataFrame, users: DataFrame, fact: DataFrame) -> DataFrame:
    """Per principal: clear emails or not, visible distinct users and their answers.

    Principals with an ``'ALL'`` rule see every user; their totals are one
    scalar computed once, so no principal is paired with every user.
    Users and answers are summed per set of regions that a user's rows name.
    There are few such sets, and regional principals are matched to those.
    """
    answers = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("_answers"))
    per_set = cut_lineage(
        users.groupBy("user_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
        .join(answers, "user_id", "left")
        .groupBy("regions").agg(F.count(F.lit(1)).alias("_users"), F.coalesce(F.sum("_answers"), F.lit(0)).alias("_answers")))
    totals = per_set.agg(F.coalesce(F.sum("_users"), F.lit(0)).alias("_users"),
                         F.coalesce(F.sum("_answers"), F.lit(0)).alias("_all_answers"))
    flags = effective.groupBy("principal").agg(
        F.coalesce(F.bool_or(F.coalesce(F.col("pii_access"), F.lit(False))),
                   F.lit(False)).alias("pii_clear"),
        F.bool_or(F.coalesce(F.col("allowed_region") == F.lit(ALL_REGIONS), F.lit(False)))
        .alias("_sees_all"))
    regional = (effective.join(flags.where(~F.col("_sees_all")).select("principal"), "principal")
                .where(F.col("allowed_region").isNotNull())
                .select("principal", F.col("allowed_region").alias("region")).distinct())
    per_regional = (regional.join(per_set.withColumn("region", F.explode("regions")), "region")
                    .select("principal", "regions", "_users", "_answers").distinct()
                    .groupBy("principal").agg(F.sum("_users").alias("_users"), F.sum("_answers").alias("_answers")))
    # One scalar subquery for both totals, so the answers are aggregated once.
    both = totals.select(F.struct("_users", "_all_answers").alias("_t")).scalar()
    total_users, total_answers = both.getField("_users"), both.getField("_all_answers")
    return (flags.join(per_regional, "principal", "left")
            .select("principal", "pii_clear",
                    F.when(F.col("_sees_all"), total_users)
                     .otherwise(F.coalesce(F.col("_users"), F.lit(0))).cast("bigint")
                     .alias("visible_users"),
                    F.when(F.col("_sees_all"), total_answers)
                     .otherwise(F.coalesce(F.col("_answers"), F.lit(0))).cast("bigint")
                     .alias("visible_answers")))


def effective_privileges_held(grants: DataFrame) -> DataFrame:
    """Grants in force: (principal, privilege, securable) whose last change is a GRANT."""
    securable = ["privilege", "securable_type", "catalog_name", "schema_name", "table_name"]
    return (grants.groupBy("principal", *securable)
            .agg(F.max_by("action", "change_id").alias("_last"))
            .where(F.col("_last") == "GRANT").drop("_last"))


def effective_privileges(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Who can read or modify each table, replaying the grant history.

    The last change (by ``change_id``) of each (principal, privilege,
    securable) decides whether it is held. Principals hold their own grants
    and those of their groups. Reading needs USE CATALOG, USE SCHEMA and
    SELECT or ALL PRIVILEGES on the table; modifying needs MODIFY or ALL
    PRIVILEGES instead of SELECT.
    """
    securable = ["privilege", "securable_type", "catalog_name", "schema_name", "table_name"]
    held = effective_privileges_held(grants)
    via_group = (members.select(F.col("principal").alias("_member"), "group_name")
                 .join(held, F.col("group_name") == held.principal)
                 .select(F.col("_member").alias("principal"), *securable))
    holds = held.unionByName(via_group).distinct()

    named_table = (F.col("securable_type") == "TABLE") & F.col("schema_name").isNotNull() \
        & F.col("table_name").isNotNull()
    table_rights = (holds.where(named_table)
                    .groupBy("principal", "catalog_name", "schema_name", "table_name")
                    .agg(F.bool_or(F.col("privilege").isin("SELECT", "ALL PRIVILEGES")).alias("_sel"),
                         F.bool_or(F.col("privilege").isin("MODIFY", "ALL PRIVILEGES")).alias("_mod")))
    use_catalog = (holds.where((F.col("privilege") == "USE CATALOG")
                               & (F.col("securable_type") == "CATALOG"))
                   .select("principal", "catalog_name", F.lit(True).alias("_cat")).distinct())
    use_schema = (holds.where((F.col("privilege") == "USE SCHEMA")
                              & (F.col("securable_type") == "SCHEMA"))
                  .select("principal", "catalog_name", "schema_name", F.lit(True).alias("_sch"))
                  .distinct())
    rights = (table_rights
              .join(use_catalog, ["principal", "catalog_name"], "left")
              .join(use_schema, ["principal", "catalog_name", "schema_name"], "left"))
    usable = F.coalesce(F.col("_cat"), F.lit(False)) & F.coalesce(F.col("_sch"), F.lit(False))
    return (rights.select("principal", "catalog_name", "schema_name", "table_name",
                          (usable & F.col("_sel")).alias("can_select"),
                          (usable & F.col("_mod")).alias("can_modify"))
                  .where(F.col("can_select") | F.col("can_modify")))


def pii_access_audit(audit_events: DataFrame, action: str = "getTable",
                     pattern: str = "%dim_user%") -> DataFrame:
    """Who read a sensitive table: distinct matching events per (email, table).

    Copies of an event are identical, so a whole-row distinct over the few
    projected columns removes them before the per-reader aggregation.
    """
    hits = (audit_events
            .where((F.col("action_name") == F.lit(action))
                   & F.col("request_params.full_name_arg").like(pattern))
            .select("event_id", "event_time",
                    F.col("user_identity.email").alias("email"),
                    F.col("request_params.full_name_arg").alias("full_name_arg"))
            .distinct())
    return (hits.groupBy("email", "full_name_arg")
            .agg(F.count(F.lit(1)).alias("reads"),
                 F.min("event_time").alias("first_read"),
                 F.max("event_time").alias("last_read")))


def access_review(grants: DataFrame, members: DataFrame, audit_events: DataFrame,
                  action: str = "getTable") -> DataFrame:
    """Every principal's right to read a table, with the reads in the audit log and whether it went unused.

    Groups are left out, as only their members read. Emails and table names are
    matched regardless of case. Reads are counted per reader and table before the join.
    """
    rights = (effective_privileges(grants, members).where("can_select")
              .join(members.select(F.col("group_name").alias("principal")), "principal", "left_anti")
              .select("principal", "catalog_name", "schema_name", "table_name",
                      F.lower("principal").alias("_email"),
                      F.lower(F.concat("catalog_name", F.lit("."), "schema_name", F.lit("."), "table_name")).alias("_table")))
    reads = (audit_events.where(F.col("action_name") == action)
             .select("event_id", "event_time", F.lower("user_identity.email").alias("_email"),
                     F.lower("request_params.full_name_arg").alias("_table")).distinct()
             .groupBy("_email", "_table").agg(F.count("*").alias("reads"), F.max("event_time").alias("last_read")))
    return (rights.join(reads, ["_email", "_table"], "left")
            .select("principal", "catalog_name", "schema_name", "table_name",
                    F.coalesce("reads", F.lit(0)).alias("reads"), "last_read", F.col("reads").isNull().alias("unused")))


def define_reader_functions(spark: SparkSession, policy: str, reader: str | None, mask: str, visible: str,
                            temporary: bool = False) -> tuple[str, str]:
    """Define two SQL functions of one reader: ``mask(email)`` and ``visible(region)``.

    They follow :func:`pii_clear` and :func:`region_visible`, and look the
    reader up in ``policy`` on every call, so an edit shows on the next read.
    Without a reader nothing is visible and every email is masked.
    """
    name = "NULL" if reader is None else "'" + reader.replace("\\", "\\\\").replace("'", "\\'") + "'"
    own = f"FROM {policy} WHERE principal = {name}"
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"CREATE OR REPLACE {kind} {mask}(email STRING) RETURNS STRING RETURN "
              f"if((SELECT count_if(pii_access) {own}) > 0, email, '***@' || get(split(email, '@'), 1))")
    spark.sql(f"CREATE OR REPLACE {kind} {visible}(region STRING) RETURNS BOOLEAN RETURN "
              f"(SELECT count_if(allowed_region = '{ALL_REGIONS}') {own}) > 0 "
              f"OR coalesce(region IN (SELECT allowed_region {own} AND allowed_region IS NOT NULL), false)")
    return mask, visible

"""DuckDB statements of what the staging and warehouse queries return.

They restate each result independently of Spark, over the same Parquet
tables registered as views under their names, and serve as oracles in the
tests. The lenient conversions are spelled out with regular expressions
(``sql_int``, ``sql_double``) because DuckDB's own casts are stricter in
some places and looser in others.
"""

from __future__ import annotations


def sql_trim(x: str) -> str:
    """Remove characters up to U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def sql_int(x: str) -> str:
    t = sql_trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]*)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END)"
    )


def sql_double(x: str) -> str:
    t = sql_trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '\\+?inf(inity)?') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE END)"
    )


def sql_blank(x: str) -> str:
    return f"({x} IS NULL OR {sql_trim(x)} = '')"


def sql_key(x: str) -> str:
    """Normalised booking number: trimmed, leading zeros removed, '0' for all zeros."""
    t = sql_trim(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {t} = '' THEN NULL "
        f"WHEN regexp_replace({t}, '^0+', '') = '' THEN '0' "
        f"ELSE regexp_replace({t}, '^0+', '') END)"
    )


TYPED_ROWS_CTE = f"""typed AS (
  SELECT source_file, line_no, PassengerId, Voyage, Departure,
         {sql_int('Survived')} AS Survived, Name, Sex, {sql_double('Age')} AS Age,
         Siblings_Spouses_Aboard AS SibSp, Parents_Children_Aboard AS Parch, Ticket,
         {sql_double('Fare')} AS Fare, Cabin, Embarked, landed_at, Pclass
  FROM manifest_rows)"""

TYPED_COLUMNS_SQL = (
    "source_file, line_no, PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, "
    "Parch, Ticket, Fare, Cabin, Embarked, landed_at"
)

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM manifest_rows"

PARTITION_PROFILE_SQL = """
SELECT CAST(line_no % 8 AS INTEGER) AS partition_id, count(*) AS n_rows, 8 AS num_partitions
FROM manifest_rows GROUP BY 1"""

HEAD_ROW_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT source_file, line_no, PassengerId, Voyage, Departure, Survived, Pclass, Name, Sex, Age,
       SibSp, Parch, Ticket, Fare, Cabin, Embarked, landed_at
FROM typed ORDER BY landed_at, source_file, line_no LIMIT 1"""

CAST_INT_SQL = f"SELECT source_file, line_no, landed_at, {sql_int('Survived')} AS Survived FROM manifest_rows"

CAST_DOUBLE_SQL = f"""
SELECT source_file, line_no, landed_at, {sql_double('Age')} AS Age, {sql_double('Fare')} AS Fare
FROM manifest_rows"""

RENAME_COLUMNS_SQL = """
SELECT source_file, line_no, PassengerId, Voyage, Departure, Survived, Pclass, Name, Sex, Age,
       Siblings_Spouses_Aboard AS SibSp, Parents_Children_Aboard AS Parch, Ticket, Fare, Cabin,
       Embarked, landed_at
FROM manifest_rows"""

REPLACE_COLUMN_SQL = f"SELECT * REPLACE ({sql_double('Age')} AS Age) FROM manifest_rows"

_PROFILED = [
    "source_file", "PassengerId", "Voyage", "Departure", "Survived", "Pclass", "Name", "Sex", "Age",
    "Siblings_Spouses_Aboard", "Parents_Children_Aboard", "Ticket", "Fare", "Cabin", "Embarked",
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_trim(c)} = '') AS n_blank,
       count(DISTINCT {c}) AS n_distinct,
       CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM manifest_rows"""
    for c in _PROFILED
)

_CASTS = [("Survived", sql_int), ("Age", sql_double), ("Fare", sql_double)]

CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {sql_blank(c)}) AS n_missing,
       count(*) FILTER (WHERE {f(c)} IS NOT NULL) AS n_converted,
       count(*) FILTER (WHERE NOT {sql_blank(c)} AND {f(c)} IS NULL) AS n_failed
FROM manifest_rows"""
    for c, f in _CASTS
)

PARTITION_VALUE_AUDIT_SQL = """
SELECT Pclass, count(*) AS n_rows, coalesce(Pclass IN ('1', '2', '3'), false) AS expected
FROM manifest_rows GROUP BY Pclass"""

FILE_ROW_COUNTS_SQL = """
SELECT source_file, landed_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct_rows,
       count(*) FILTER (WHERE Pclass = '1') AS n_class_1,
       count(*) FILTER (WHERE Pclass = '2') AS n_class_2,
       count(*) FILTER (WHERE Pclass = '3') AS n_class_3,
       count(*) FILTER (WHERE Pclass IS NULL OR Pclass NOT IN ('1', '2', '3')) AS n_class_other
FROM manifest_rows GROUP BY source_file, landed_at"""

LATE_FILE_REPORT_SQL = """
WITH per_file AS (
  SELECT source_file, landed_at,
         min(CASE WHEN regexp_full_match(Departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(Departure AS DATE) END) AS departure
  FROM manifest_rows GROUP BY source_file, landed_at)
SELECT source_file, landed_at, departure,
       CAST(floor(epoch(landed_at - CAST(departure AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM per_file
WHERE departure IS NOT NULL AND floor(epoch(landed_at - CAST(departure AS TIMESTAMP)) / 86400) > 30"""

SURVIVAL_BY_CLASS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM manifest_rows),
s AS (SELECT Pclass, Sex, {sql_int('Survived')} AS survived FROM d)
SELECT Pclass, Sex, count(*) AS n_rows,
       count(*) FILTER (WHERE survived IN (0, 1)) AS n_known,
       count(*) FILTER (WHERE survived = 1) AS n_survived,
       CASE WHEN count(*) FILTER (WHERE survived IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE survived = 1))::DOUBLE
                 / count(*) FILTER (WHERE survived IN (0, 1)) END AS survival_rate
FROM s GROUP BY Pclass, Sex"""

DUPLICATE_ROW_REMOVAL_SQL = "SELECT DISTINCT * FROM manifest_rows"

LATEST_ROW_PER_PASSENGER_SQL = f"""
WITH {TYPED_ROWS_CTE},
keyed AS (SELECT {sql_key('PassengerId')} AS k, * FROM typed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
  FROM keyed WHERE k IS NOT NULL)
SELECT k AS PassengerId, source_file, line_no, landed_at, Voyage, Departure, Survived, Name, Sex,
       Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, Pclass
FROM ranked WHERE rn = 1"""

PARTITION_PREVIEW_ROWS_SQL = f"""
WITH {TYPED_ROWS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Pclass ORDER BY landed_at, source_file, line_no) AS INTEGER) AS rank
  FROM typed)
SELECT Pclass, rank, {TYPED_COLUMNS_SQL} FROM ranked WHERE rank <= 5"""

CHANGE_FEED_COMPACTION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM passenger_changes) WHERE rn = 1"""

TABLE_SNAPSHOT_DIFF_SQL = f"""
WITH new AS ({LATEST_ROW_PER_PASSENGER_SQL}),
old AS (SELECT {sql_key('PassengerId')} AS k, * EXCLUDE (PassengerId) FROM passenger_table),
old_k AS (SELECT * FROM old WHERE k IS NOT NULL),
per_old AS (
  SELECT o.k,
         bool_or(n.PassengerId IS NOT NULL) AS has_new,
         bool_and(coalesce(
           o.Voyage IS NOT DISTINCT FROM n.Voyage AND o.Departure IS NOT DISTINCT FROM n.Departure
           AND o.Survived IS NOT DISTINCT FROM n.Survived AND o.Name IS NOT DISTINCT FROM n.Name
           AND o.Sex IS NOT DISTINCT FROM n.Sex AND o.Age IS NOT DISTINCT FROM n.Age
           AND o.SibSp IS NOT DISTINCT FROM n.SibSp AND o.Parch IS NOT DISTINCT FROM n.Parch
           AND o.Ticket IS NOT DISTINCT FROM n.Ticket AND o.Fare IS NOT DISTINCT FROM n.Fare
           AND o.Cabin IS NOT DISTINCT FROM n.Cabin AND o.Embarked IS NOT DISTINCT FROM n.Embarked
           AND o.Pclass IS NOT DISTINCT FROM n.Pclass, false)) AS all_equal
  FROM old_k o LEFT JOIN new n ON o.k = n.PassengerId GROUP BY o.k)
SELECT k AS PassengerId,
       CASE WHEN NOT has_new THEN 'removed' WHEN all_equal THEN 'same' ELSE 'changed' END AS status
FROM per_old
UNION ALL
SELECT PassengerId, 'added' AS status FROM new WHERE PassengerId NOT IN (SELECT k FROM old_k)"""

DUPLICATE_DELIVERY_DETECTION_SQL = """
WITH o AS (
  SELECT checksum, arg_min(arrival_id, (arrived_at, arrival_id)) AS original_arrival_id
  FROM file_arrivals GROUP BY checksum)
SELECT a.arrival_id, a.file_name, a.checksum, o.original_arrival_id,
       o.original_arrival_id <> a.arrival_id AS is_duplicate
FROM file_arrivals a JOIN o USING (checksum)"""

DECLARED_COUNT_RECONCILIATION_SQL = """
WITH d AS (
  SELECT file_name, arg_max(declared_rows, (arrived_at, arrival_id)) AS declared_rows
  FROM file_arrivals WHERE starts_with(file_name, 'landing/') GROUP BY file_name),
s AS (SELECT source_file AS file_name, count(DISTINCT line_no) AS staged_rows FROM manifest_rows GROUP BY 1)
SELECT d.file_name, d.declared_rows, coalesce(s.staged_rows, 0) AS staged_rows,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(s.staged_rows, 0) = 0 THEN 'missing'
            WHEN s.staged_rows = d.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM d LEFT JOIN s USING (file_name)"""

ORPHAN_FILE_REPORT_SQL = """
WITH files AS (SELECT source_file AS file_name FROM manifest_rows UNION SELECT file_name FROM manifest_lines),
n AS (SELECT file_name, count(*) AS n_notifications FROM file_arrivals GROUP BY 1)
SELECT file_name, 'no_notification' AS kind, 0::BIGINT AS n_notifications
FROM files WHERE file_name NOT IN (SELECT file_name FROM n)
UNION ALL
SELECT file_name, 'no_file' AS kind, n_notifications FROM n WHERE file_name NOT IN (SELECT file_name FROM files)"""

STAGED_ROWS_TO_PARTITIONED_TABLE_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT {TYPED_COLUMNS_SQL}, nullif(Pclass, '') AS Pclass FROM typed"""

WRITTEN_PARTITION_PROFILE_SQL = """
SELECT nullif(Pclass, '') AS Pclass, count(*) AS n_rows FROM manifest_rows GROUP BY 1"""

PARTITION_PRUNED_READ_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT {TYPED_COLUMNS_SQL}, Pclass FROM typed WHERE Pclass = '1'"""

_ANY_BAD = " OR ".join(f"(NOT {sql_blank(c)} AND {f(c)} IS NULL)" for c, f in _CASTS)

LOAD_RUN_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows_read,
       count(*) FILTER (WHERE {_ANY_BAD}) AS n_rows_bad,
       count(*) AS n_rows_written,
       count(DISTINCT coalesce(nullif(Pclass, ''), chr(0))) AS n_partitions,
       count(DISTINCT source_file) AS n_input_files
FROM manifest_rows"""

BAD_VALUE_QUARANTINE_SQL = f"""
WITH b AS (
  SELECT source_file, line_no, landed_at,
         list_filter([{", ".join(f"CASE WHEN NOT {sql_blank(c)} AND {f(c)} IS NULL THEN '{c}' END" for c, f in _CASTS)}],
                     lambda x: x IS NOT NULL) AS bad_columns
  FROM manifest_rows)
SELECT * FROM b WHERE len(bad_columns) > 0"""

STRICT_TYPED_LOAD_SQL = "\nUNION\n".join(
    f"""SELECT source_file, line_no, landed_at, '{c}' AS column_name, {c} AS raw_value
FROM manifest_rows WHERE NOT {sql_blank(c)} AND {f(c)} IS NULL"""
    for c, f in _CASTS
)

_WAREHOUSE_READ_BACK = (
    "PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, "
    "Embarked, loaded_at, nullif(Pclass, '') AS Pclass"
)

PASSENGER_CHANGES_MERGE_SQL = f"""
WITH last AS ({CHANGE_FEED_COMPACTION_SQL})
SELECT {_WAREHOUSE_READ_BACK} FROM passenger_table
WHERE PassengerId IS NULL OR PassengerId NOT IN (SELECT PassengerId FROM last)
UNION ALL
SELECT PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
       Embarked, changed_at AS loaded_at, nullif(Pclass, '') AS Pclass
FROM last WHERE op <> 'delete'"""

VOYAGE_MANIFEST_EXPORT_SQL = """
SELECT nullif(PassengerId, '') AS PassengerId, nullif(Voyage, '') AS Voyage, nullif(Departure, '') AS Departure, Survived,
       nullif(Name, '') AS Name, nullif(Sex, '') AS Sex, Age, nullif(SibSp, '') AS SibSp, nullif(Parch, '') AS Parch,
       nullif(Ticket, '') AS Ticket, Fare, nullif(Cabin, '') AS Cabin, nullif(Embarked, '') AS Embarked,
       nullif(Pclass, '') AS Pclass
FROM passenger_table"""

PASSENGER_HISTORY_SQL = """
WITH events AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY PassengerId ORDER BY changed_at) AS valid_to
  FROM (SELECT * FROM passenger_changes
        QUALIFY row_number() OVER (PARTITION BY PassengerId, changed_at ORDER BY change_id DESC) = 1))
SELECT PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       Pclass, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(changed_at) FROM passenger_changes c WHERE c.PassengerId = t.PassengerId) AS valid_to
FROM passenger_table t
UNION ALL
SELECT PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       Pclass, changed_at, valid_to
FROM events WHERE op <> 'delete'"""

MANIFEST_UPSERT_INTO_WAREHOUSE_SQL = f"""
WITH w AS ({LATEST_ROW_PER_PASSENGER_SQL})
SELECT {_WAREHOUSE_READ_BACK} FROM passenger_table
WHERE {sql_key('PassengerId')} IS NULL OR {sql_key('PassengerId')} NOT IN (SELECT PassengerId FROM w)
UNION ALL
SELECT PassengerId, Voyage, Departure, Survived, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
       Embarked, landed_at AS loaded_at, nullif(Pclass, '') AS Pclass
FROM w"""

RAW_ARCHIVE_BY_LANDING_DATE_SQL = "SELECT *, CAST(landed_at AS DATE) AS landing_date FROM manifest_rows"

VOYAGE_PARTITIONED_WRITE_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT source_file, line_no, PassengerId, Departure, Survived, Pclass, Name, Sex, Age, SibSp, Parch,
       Ticket, Fare, Cabin, Embarked, landed_at, nullif(Voyage, '') AS Voyage
FROM typed"""

INCREMENTAL_FILE_INGEST_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT {TYPED_COLUMNS_SQL}, nullif(Pclass, '') AS Pclass FROM typed
WHERE source_file IN (SELECT file_name FROM file_arrivals)"""

FILE_DIALECT_REPORT_SQL = """
SELECT file_name, landed_at, count(*) AS n_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       CASE WHEN count(*) FILTER (WHERE length(line) > 0 AND ends_with(line, chr(13)))
                 = count(*) FILTER (WHERE length(line) > 0) THEN 'CRLF'
            WHEN count(*) FILTER (WHERE length(line) > 0 AND ends_with(line, chr(13))) = 0 THEN 'LF'
            ELSE 'mixed' END AS line_ending,
       count(*) FILTER (WHERE line = '' OR line = chr(13)) AS n_blank_lines
FROM manifest_lines GROUP BY file_name, landed_at"""

_CANONICAL_LIST = (
    "['PassengerId', 'Voyage', 'Departure', 'Survived', 'Pclass', 'Name', 'Sex', 'Age', "
    "'Siblings/Spouses Aboard', 'Parents/Children Aboard', 'Ticket', 'Fare', 'Cabin', 'Embarked']"
)

HEADER_CHECK_QUARANTINE_SQL = f"""
WITH latest AS (SELECT file_name, max(landed_at) AS landed_at FROM manifest_lines GROUP BY 1),
h AS (
  SELECT l.file_name,
         list_transform(
           string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), ''), ','),
           lambda x: {sql_trim('x')}) AS header_names
  FROM manifest_lines l JOIN latest USING (file_name, landed_at) WHERE line_no = 1)
SELECT file_name, header_names, header_names = {_CANONICAL_LIST} AS exact_match,
       list_filter({_CANONICAL_LIST},
                   lambda c: NOT list_contains(list_transform(header_names, lambda x: lower(x)), lower(c))) AS missing_names,
       list_filter(header_names,
                   lambda n: NOT list_contains(list_transform({_CANONICAL_LIST}, lambda x: lower(x)), lower(n))) AS extra_names
FROM h"""

STREAMING_ARRIVAL_COUNTS_SQL = """
SELECT Voyage, date_trunc('hour', landed_at) AS window_start,
       date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS window_end, count(*) AS n_rows
FROM manifest_rows GROUP BY 1, 2, 3"""

VOYAGE_LOAD_LATENCY_SQL = """
WITH v AS (SELECT * FROM manifest_rows WHERE Voyage IS NOT NULL),
d AS (
  SELECT Voyage,
         min(CASE WHEN regexp_full_match(Departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(Departure AS DATE) END) AS departure
  FROM v GROUP BY Voyage)
SELECT v.Voyage, d.departure, count(*) AS n_rows, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       CAST(CAST(min(landed_at) AS DATE) - d.departure AS INTEGER) AS first_days_after,
       CAST(CAST(max(landed_at) AS DATE) - d.departure AS INTEGER) AS last_days_after,
       CASE WHEN d.departure IS NOT NULL
            THEN count(*) FILTER (WHERE CAST(landed_at AS DATE) - d.departure > 30) END AS n_late_rows
FROM v JOIN d USING (Voyage) GROUP BY v.Voyage, d.departure"""

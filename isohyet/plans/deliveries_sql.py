"""DuckDB reference queries for the jobs in ``deliveries``."""

from isohyet.plans.common_sql import render_per_column
from isohyet.schema import FIELDS, MEASUREMENTS, READING_COLUMNS

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_IS_VALID_DATE = r"(regexp_full_match({0}, '\d{{4}}-\d\d-\d\d') AND coalesce(year(TRY_CAST({0} AS DATE)) > 0, false))"

_TOKENIZED_LINES = """
    SELECT *, list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                             lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)) AS f
    FROM observation_lines
"""

_INVALID_NUMBER_CASES = " ".join(
    f"WHEN f[{field_no}] NOT IN {_NULL_TOKENS} AND NOT regexp_full_match(f[{field_no}], {_NUMBER_PATTERN}) THEN {field_no}"
    for field_no, name in enumerate(READING_COLUMNS, 1)
    if name in MEASUREMENTS
)

_VALIDATED_LINES = f"""
    SELECT *, CASE WHEN len(f) != 23 THEN 'field_count' WHEN field_no = 1 THEN 'bad_date'
                   WHEN field_no > 1 THEN 'bad_number' END AS reason
    FROM (SELECT *, CASE WHEN len(f) != 23 THEN NULL
                         WHEN f[1] NOT IN {_NULL_TOKENS} AND NOT {_IS_VALID_DATE.format("f[1]")} THEN 1
                         {_INVALID_NUMBER_CASES} END AS field_no
          FROM ({_TOKENIZED_LINES}) WHERE line_no != 1 AND line_text != '')
"""

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(if(f[{field_no}] IN {_NULL_TOKENS}, NULL, f[{field_no}]) AS {field.data_type}) AS {field.name}"
    for field_no, field in enumerate(FIELDS, 1)
)

ACCEPTED_LINES = f"SELECT line_id, file_name, {_TYPED_FIELDS} FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"

TYPED_READINGS = f"SELECT file_name, {render_per_column(READING_COLUMNS, '{c}')} FROM ({ACCEPTED_LINES})"

REJECTED_LINES = f"""
    SELECT line_id, file_name, line_no, line_text, reason, field_no FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
    WITH fields AS (
        SELECT line_no, (generate_subscripts(f, 1) - 1)::INT AS column_position, unnest(f) AS field
        FROM ({_TOKENIZED_LINES}) WHERE len(f) = 23
    )
    SELECT max(field) FILTER (line_no = 1) AS column_name, column_position,
           count(*) FILTER (line_no != 1 AND field IN {_NULL_TOKENS}) AS missing_count,
           count(*) FILTER (line_no != 1 AND regexp_full_match(field, {_NUMBER_PATTERN})) AS number_count,
           count(*) FILTER (line_no != 1) - missing_count - number_count AS text_count,
           if(text_count = 0, 'double', 'string') AS inferred_type
    FROM fields GROUP BY column_position
"""

PARSED_DATES = f"""
    SELECT line_id,
           CASE WHEN d IN {_NULL_TOKENS} THEN 'missing' WHEN {_IS_VALID_DATE.format("d")} THEN 'ok' ELSE 'malformed' END AS status,
           if(status = 'ok', TRY_CAST(d AS DATE), NULL) AS obs_date, month(obs_date)::INT AS month_no
    FROM (SELECT line_id, split_part(line_text, ',', 1) AS d
          FROM observation_lines WHERE line_no != 1 AND line_text != '')
"""

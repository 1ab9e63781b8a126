"""DuckDB reference queries for ``ingest``.

DuckDB has no XML parser, so records are matched with regular expressions. These support only
empty row elements, with character references limited to line breaks and tabs.
"""

from askhouse.definitions import XmlField, XmlLayout
from askhouse.model import POSTS_XML, TAGS_XML

_ESCAPE = "&(?:lt|gt|amp|quot|apos|#xA|#xD|#x9);"
_QUOTED = f"""("(?:[^<&"]|{_ESCAPE})*"|''(?:[^<&'']|{_ESCAPE})*'')"""
_ATTRIBUTE = rf"\s+([A-Za-z_][\w.-]*)\s*=\s*{_QUOTED}"
_ENVELOPE = r"\x{FEFF}?\s*(<\?xml[^>]*\?>|</?posts>|</?tags>)?\s*"
_INTEGER = "-?[0-9]+"
_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
_UNESCAPED = """text[2:-2].replace(chr(9), ' ').replace('&lt;', '<').replace('&gt;', '>')
    .replace('&quot;', '"').replace('&apos;', '''').replace('&#xA;', chr(10))
    .replace('&#xD;', chr(13)).replace('&#x9;', chr(9)).replace('&amp;', '&')"""


def _elements(table: str) -> str:
    return rf"""
    SELECT *, regexp_extract_all(line_text, '{_ATTRIBUTE}', 1) AS names,
           [{_UNESCAPED} FOR text IN regexp_extract_all(line_text, '{_ATTRIBUTE}', 2)] AS texts,
           regexp_full_match(line_text, '\s*<row(?:{_ATTRIBUTE})*\s*(/>|>\s*</row\s*>)\s*')
               AND list_unique(names) = len(names) AS is_element
    FROM {table} WHERE NOT regexp_full_match(line_text, '{_ENVELOPE}')"""


def _attributes(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (line_text, names, texts),
           unnest(names) AS attribute_name, unnest(texts) AS text
    FROM ({_elements(table)}) WHERE is_element"""


def _cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    pattern, sql_type = (
        (_INTEGER, "BIGINT") if data_type == "bigint" else (_TIME, "TIMESTAMP")
    )
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def records(table: str, layout: XmlLayout) -> str:
    """Build a query that parses archived lines into typed columns and an ``is_sound`` flag."""

    def attribute_sql(field: XmlField) -> str:
        return f"texts[list_position(names, '{field.attribute}')]"

    columns_sql = ", ".join(
        f"{_cast_sql(attribute_sql(f), f.data_type)} AS {f.column}"
        for f in layout.fields
    )
    casts_valid = " AND ".join(
        f"({attribute_sql(f)} IS NULL) = ({f.column} IS NULL)" for f in layout.fields
    )
    typed_query = f"SELECT *, {columns_sql} FROM ({_elements(table)})"
    return f"SELECT *, is_element AND {casts_valid} AS is_sound FROM ({typed_query})"


def _valid_records(table: str, layout: XmlLayout) -> str:
    return f"SELECT {', '.join(layout.columns)} FROM ({records(table, layout)}) WHERE is_sound"


DUMP_POSTS = _valid_records("posts_xml", POSTS_XML)
DUMP_TAGS = _valid_records("tags_xml", TAGS_XML)
VALID_DELIVERED_POSTS = _valid_records("daily_xml", POSTS_XML)

# CTEs that let a query on the posts and tags tables run against the dump instead.
WITH_DUMP = (
    f"WITH posts AS MATERIALIZED ({DUMP_POSTS}), tags AS MATERIALIZED ({DUMP_TAGS})"
)

DELIVERED_RECORDS = f"""
WITH delivered AS ({records("daily_xml", POSTS_XML)})
SELECT file_id, line_no, id, post_type_id, last_activity_date, score, title
FROM delivered WHERE is_sound
UNION ALL BY NAME
SELECT file_id, line_no, line_text AS corrupt_record FROM delivered WHERE NOT is_sound
"""

FILE_VALIDATION_RESULTS = f"""
SELECT file_id, count(line_no) AS records,
       min(line_no) FILTER (corrupt_record IS NOT NULL) AS first_bad_line,
       first_bad_line IS NULL AS accepted, if(accepted, records, 0) AS loaded_rows
FROM (SELECT DISTINCT file_id FROM daily_xml) LEFT JOIN ({DELIVERED_RECORDS}) USING (file_id)
GROUP BY file_id
"""

DUMP_TAGS_AS_INFERRED = f"""
SELECT tag_count AS "Count", excerpt_post_id AS ExcerptPostId, id AS Id, tag_name AS TagName,
       wiki_post_id AS WikiPostId
FROM ({DUMP_TAGS})
"""

DELIVERY_AUDIT = r"""
SELECT file_id, count(*) AS lines,
       NOT bool_or(regexp_full_match(line_text,
           '\x{FEFF}?\s*(<\?xml[^>]*>)?\s*((<posts>)?\s*</posts\s*>|<posts\s*/>)\s*'
       )) AS is_cut_off,
       nullif(min(file_id) OVER (PARTITION BY string_agg(line_text, chr(10) ORDER BY line_no)),
              file_id) AS copy_of
FROM daily_xml GROUP BY file_id
"""

INFERRED_COLUMNS = rf"""
SELECT source, attribute_name AS column_name,
       (row_number() OVER (PARTITION BY source ORDER BY attribute_name))::INT AS column_position,
       CASE WHEN bool_and(text = '') THEN 'string'
            WHEN bool_and(text = '' OR {_cast_sql("text", "bigint")} IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '({_INTEGER}(\.[0-9]+)?)?')) THEN 'double'
            WHEN bool_and(text IN ('', 'true', 'false')) THEN 'boolean'
            WHEN bool_and(text = '' OR {_cast_sql("text", "time")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(*) AS records
FROM (SELECT 'posts_xml' AS source, * FROM ({_attributes("posts_xml")})
      UNION ALL SELECT 'tags_xml', * FROM ({_attributes("tags_xml")}))
GROUP BY source, attribute_name
"""

ATTRIBUTE_DRIFT = f"""
SELECT attribute_name, count(declared) > 0 AS is_declared, count(file_id) AS records,
       count(DISTINCT file_id) AS files,
       min(arrived_at)::DATE AS first_day, max(arrived_at)::DATE AS last_day
FROM ({_attributes("daily_xml")}) FULL JOIN (
    SELECT unnest({[field.attribute for field in POSTS_XML.fields]}) AS attribute_name,
           1 AS declared
) USING (attribute_name)
GROUP BY attribute_name
"""

ATTRIBUTE_TYPES = rf"""
SELECT attribute_name,
       count(*) FILTER (regexp_full_match(text, '{_INTEGER}')) AS integer_values,
       count(*) FILTER (regexp_full_match(text, '{_INTEGER}\.[0-9]+')) AS fractional_values,
       count(*) FILTER (text IN ('true', 'false')) AS boolean_values,
       count(*) - integer_values - fractional_values - boolean_values AS other_values,
       CASE WHEN integer_values = count(*) THEN 'integer'
            WHEN integer_values + fractional_values = count(*) THEN 'fractional'
            WHEN boolean_values = count(*) THEN 'boolean' ELSE 'string' END AS detected_type
FROM ({_attributes("daily_xml")}) GROUP BY attribute_name
"""

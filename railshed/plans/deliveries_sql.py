"""DuckDB reference queries for the JSON and text ingestion jobs."""

from railshed.operators.wide_months import ID_ATTRIBUTE, NAME_ATTRIBUTE
from railshed.plans.inputs_sql import (
    PAGE_FEATURES,
    PARSED_PAGES,
    attribute,
    json_objects_sql,
)
from railshed.schemas import ACS_VARIABLES
from railshed.sources.json_records import HOURLY_FIELDS

HOURLY_EXPORT_RECORDS = f"""
    SELECT file_id, record_no, {", ".join(f"record ->> '{f}' AS {f}" for f in HOURLY_FIELDS)}
    FROM (SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
          FROM (SELECT file_id, {json_objects_sql("body", "$")} AS records
                FROM inbox_files WHERE kind = 'hourly_json'))
"""

ACS_REPLY_ROWS = f"""
    WITH replies AS (
        SELECT file_id, from_json(if(json_valid(body), body, NULL), '[["VARCHAR"]]') AS arrays
        FROM inbox_files WHERE kind = 'acs_json'),
    rows AS (
        SELECT file_id, [lower(name) FOR name IN arrays[1]] AS header,
               generate_subscripts(arrays[2:], 1) AS row_no, unnest(arrays[2:]) AS cells
        FROM replies)
    SELECT file_id, row_no,
           cells[list_position(header, 'state')] || cells[list_position(header, 'county')]
               || cells[list_position(header, 'tract')] AS geoid,
           {", ".join(f"cells[list_position(header, '{v}')] AS {v}" for v in ACS_VARIABLES)}
    FROM rows
    WHERE len(cells) = len(header)
      AND regexp_full_match(cells[list_position(header, 'state')], '[0-9]{{2}}')
      AND regexp_full_match(cells[list_position(header, 'county')], '[0-9]{{3}}')
      AND regexp_full_match(cells[list_position(header, 'tract')], '[0-9]{{6}}')
"""

QUARTERLY_EXPORT_LINES = r"""
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           'Portland TriMet' AS agency, 'quarterly_ridership' AS dataset
    FROM (SELECT file_id,
                 string_split_regex(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
          FROM inbox_files WHERE kind = 'quarterly_text' AND body <> '')
"""

SAVED_PAGE_FEATURES = f"""
    SELECT page_id, layer_id, feature_no, {attribute(ID_ATTRIBUTE)} AS object_id,
           {attribute(NAME_ATTRIBUTE)} AS station, month_values, latitude, longitude
    FROM ({PAGE_FEATURES})
"""

_PAGINATION_CTES = f"""
    WITH RECURSIVE pages AS ({PARSED_PAGES}),
    layers AS (
        SELECT layer_id, max(total_count) AS total_count,
               count(*) FILTER (features IS NULL) AS unreadable_pages
        FROM pages GROUP BY layer_id),
    saved AS (
        SELECT layer_id, result_offset AS next_offset, arg_max(len(features), page_id) AS size
        FROM pages WHERE features IS NOT NULL GROUP BY ALL),
    walk AS (
        SELECT layer_id, total_count, 0::BIGINT AS next_offset, 0::BIGINT AS pages_used FROM layers
        UNION ALL
        SELECT layer_id, total_count, next_offset + size, pages_used + 1
        FROM walk JOIN saved USING (layer_id, next_offset)
        WHERE next_offset < total_count AND size > 0)
"""

DOWNLOAD_RESUME_POINTS = f"""
    {_PAGINATION_CTES}
    SELECT layer_id, total_count, next_offset, pages_used, unreadable_pages,
           CASE WHEN next_offset >= total_count THEN 'complete'
                WHEN size = 0 THEN 'empty_page' ELSE 'missing_page' END AS status
    FROM walk JOIN layers USING (layer_id, total_count) LEFT JOIN saved USING (layer_id, next_offset)
    QUALIFY pages_used = max(pages_used) OVER (PARTITION BY layer_id)
"""

_OFFSETS_USED = f"""
    {_PAGINATION_CTES}
    SELECT layer_id, next_offset AS result_offset FROM walk
    QUALIFY pages_used < max(pages_used) OVER (PARTITION BY layer_id)
"""

ASSEMBLED_LAYERS = f"""
    SELECT layer_id, feature_no, page_id, status, attribute_names,
           [json_extract_string(feature, '$.attributes."' || name || '"') FOR name IN attribute_names]
               AS attribute_values,
           latitude, longitude
    FROM (SELECT *, list_sort(list_distinct(coalesce(json_keys(feature, '$.attributes'), []))) AS attribute_names
          FROM ({PAGE_FEATURES}) WHERE is_latest)
    JOIN ({DOWNLOAD_RESUME_POINTS}) USING (layer_id)
    WHERE page_id IN (SELECT page_id FROM feature_pages JOIN ({_OFFSETS_USED}) USING (layer_id, result_offset))
"""

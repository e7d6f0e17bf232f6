"""DuckDB reference SQL for the queries in `tidemark.queries.inventory`."""

from tidemark.queries.shared_sql import (
    DEST_PREFIX,
    EXPORTS,
    FIELDS,
    IN_PARCELS,
    SOURCE_PREFIX,
)

_SOURCE_CTES = f"""{EXPORTS},
docs AS (SELECT *, string_split(rel_path, '/') AS segments FROM exported WHERE side = 'src')"""

ROOT_COLLECTIONS = f"""
WITH {_SOURCE_CTES}
SELECT segments[1] AS root, count(*) FILTER (len(segments) = 2) AS top_docs,
       count(*) FILTER (len(segments) > 2) AS nested_docs,
       list(DISTINCT collection_id ORDER BY collection_id) AS collection_ids,
       sum(strlen(fields_json))::BIGINT AS field_bytes, max(update_time) AS newest_update
FROM docs GROUP BY root"""

BACKFILL_COVERAGE_GAPS = f"""
WITH {_SOURCE_CTES},
judged AS (SELECT *, collection_id IN (SELECT segments[1] FROM docs) AS is_scanned FROM docs)
SELECT rel_path, collection_id, if(is_scanned, 'name_filtered', 'not_scanned') AS reason
FROM judged
WHERE NOT list_contains(segments, '_ShadowJournal')
  AND (NOT is_scanned OR contains(doc_name, '_ShadowJournal'))"""

COLLECTION_GROUP_EXPORT = f"""
WITH {_SOURCE_CTES}
SELECT row_number() OVER (ORDER BY doc_name) AS ordinal, rel_path,
       CASE WHEN len(segments) > 2 THEN array_to_string(segments[:-3], '/') END AS parent_path,
       fields_json, update_time
FROM docs WHERE {IN_PARCELS}"""

FIELD_TYPE_CENSUS = f"""
WITH RECURSIVE {_SOURCE_CTES}, {FIELDS},
counts AS (
    SELECT split_part(rel_path, '/', -2) AS collection_id, field_path, kind, count(*) AS docs
    FROM items WHERE field_path <> '' GROUP BY ALL)
SELECT *, c.docs / (SELECT count(*) FROM docs WHERE collection_id = c.collection_id) AS share,
       count(*) FILTER (kind <> 'null') OVER (PARTITION BY collection_id, field_path) > 1 AS mixed
FROM counts c"""

REFERENCE_AUDIT = f"""
WITH RECURSIVE {EXPORTS}, docs AS (FROM exported WHERE side = 'dst'), {FIELDS},
held AS (
    SELECT rel_path, body AS target, count(*)::INT AS occurrences
    FROM items WHERE kind = 'reference' GROUP BY ALL)
SELECT *,
       CASE WHEN starts_with(target, {SOURCE_PREFIX}) THEN 'source'
            WHEN starts_with(target, {DEST_PREFIX}) THEN 'destination' ELSE 'other'
       END AS points_to,
       CASE points_to
           WHEN 'source' THEN target IN (SELECT {SOURCE_PREFIX} || rel_path FROM docs)
           WHEN 'destination' THEN target IN (SELECT {DEST_PREFIX} || rel_path FROM docs)
       END AS target_migrated
FROM held"""

REFERENCE_CLOSURE = f"""
WITH RECURSIVE {_SOURCE_CTES}, {FIELDS},
edges AS MATERIALIZED (
    SELECT DISTINCT i.rel_path, d.rel_path AS target
    FROM items i JOIN docs d ON d.doc_name = i.body WHERE kind = 'reference'),
reached(rel_path, hops) USING KEY (rel_path) AS (
    SELECT rel_path, 0 FROM docs WHERE collection_id = 'notes'
    UNION ALL
    SELECT DISTINCT target, hops + 1 FROM reached JOIN edges USING (rel_path)
    WHERE target NOT IN (SELECT rel_path FROM recurring.reached))
SELECT rel_path, hops FROM reached"""

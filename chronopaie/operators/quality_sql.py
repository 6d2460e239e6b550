"""The dimension checks and load preparation restated in plain SQL (DuckDB dialect).

Each text reads the landed tables as views under their own names and returns
the same rows as the DataFrame job of the same name; tests compare the two.
"""

# Roster rows prepared for storage.
LOAD_EMPLOYES_SQL = """
SELECT CAST(coalesce(id_employe, 0) AS BIGINT) AS id_employe,
       coalesce(prenom, '0') AS prenom,
       coalesce(nom, '0') AS nom
FROM employes
WHERE coalesce(id_employe, 0) <> 0
"""

# Site rows prepared for storage; none is dropped.
LOAD_CHANTIERS_SQL = """
SELECT coalesce(id_chantier, '0') AS id_chantier,
       CAST(coalesce(zone, 0) AS BIGINT) AS zone
FROM chantiers
"""

# Ids held by two or more rows, with their row and value-set counts.
DIMENSION_DUPLICATES_SQL = """
WITH staff AS (
  SELECT CAST(id_employe AS VARCHAR) AS id, prenom, nom, count(*) AS n
  FROM employes WHERE id_employe IS NOT NULL GROUP BY 1, 2, 3
), sites AS (
  SELECT id_chantier AS id, zone, count(*) AS n
  FROM chantiers WHERE id_chantier IS NOT NULL GROUP BY 1, 2
)
SELECT 'employes' AS table_name, id, CAST(sum(n) AS BIGINT) AS lignes, CAST(count(*) AS BIGINT) AS variantes
FROM staff GROUP BY id HAVING sum(n) > 1
UNION ALL
SELECT 'chantiers' AS table_name, id, CAST(sum(n) AS BIGINT) AS lignes, CAST(count(*) AS BIGINT) AS variantes
FROM sites GROUP BY id HAVING sum(n) > 1
"""

# Employee ids sharing their report name with at least one other id.
NAMESAKE_EMPLOYEES_SQL = """
WITH names AS (
  SELECT id_employe, coalesce(min(prenom), '0') AS prenom, coalesce(min(nom), '0') AS nom
  FROM employes WHERE id_employe IS NOT NULL GROUP BY id_employe
), shared AS (
  SELECT prenom, nom, count(*) AS homonymes FROM names GROUP BY prenom, nom HAVING count(*) > 1
)
SELECT n.id_employe, n.prenom, n.nom, CAST(s.homonymes AS BIGINT) AS homonymes
FROM names n JOIN shared s ON n.prenom = s.prenom AND n.nom = s.nom
"""

# What the update batches change, value by value.
DIMENSION_CHANGES_SQL = """
WITH valeurs AS (
  SELECT 'employes' AS table_name, CAST(id_employe AS VARCHAR) AS id, 'prenom' AS colonne, 'avant' AS cote,
         coalesce(prenom, '0') AS valeur FROM employes WHERE id_employe <> 0
  UNION SELECT 'employes', CAST(id_employe AS VARCHAR), 'nom', 'avant', coalesce(nom, '0') FROM employes WHERE id_employe <> 0
  UNION SELECT 'employes', CAST(id_employe AS VARCHAR), 'prenom', 'apres', coalesce(prenom, '0') FROM employes_maj WHERE id_employe <> 0
  UNION SELECT 'employes', CAST(id_employe AS VARCHAR), 'nom', 'apres', coalesce(nom, '0') FROM employes_maj WHERE id_employe <> 0
  UNION SELECT 'chantiers', coalesce(id_chantier, '0'), 'zone', 'avant', CAST(coalesce(zone, 0) AS VARCHAR) FROM chantiers
  UNION SELECT 'chantiers', coalesce(id_chantier, '0'), 'zone', 'apres', CAST(coalesce(zone, 0) AS VARCHAR) FROM chantiers_maj
), listes AS (
  SELECT table_name, id, colonne, coalesce(list(valeur ORDER BY valeur) FILTER (cote = 'avant'), []) AS avant,
         list(valeur ORDER BY valeur) FILTER (cote = 'apres') AS apres
  FROM valeurs GROUP BY 1, 2, 3
)
SELECT * FROM listes WHERE apres IS NOT NULL AND avant <> apres
"""

# Stored roster after the update batch; a repeated id keeps its largest (prenom, nom).
UPSERT_EMPLOYES_SQL = """
WITH base AS (
  SELECT id_employe, prenom, nom FROM (
    SELECT *, row_number() OVER (PARTITION BY id_employe ORDER BY prenom DESC, nom DESC) AS rn
    FROM (SELECT CAST(coalesce(id_employe, 0) AS BIGINT) AS id_employe,
                 coalesce(prenom, '0') AS prenom, coalesce(nom, '0') AS nom
          FROM employes WHERE coalesce(id_employe, 0) <> 0)) WHERE rn = 1
), batch AS (
  SELECT id_employe, prenom, nom FROM (
    SELECT *, row_number() OVER (PARTITION BY id_employe ORDER BY prenom DESC, nom DESC) AS rn
    FROM (SELECT CAST(coalesce(id_employe, 0) AS BIGINT) AS id_employe,
                 coalesce(prenom, '0') AS prenom, coalesce(nom, '0') AS nom
          FROM employes_maj WHERE coalesce(id_employe, 0) <> 0)) WHERE rn = 1
)
SELECT * FROM base WHERE id_employe NOT IN (SELECT id_employe FROM batch)
UNION ALL
SELECT * FROM batch
"""

# Stored sites after the update batch; a repeated id keeps its largest zone.
UPSERT_CHANTIERS_SQL = """
WITH base AS (
  SELECT coalesce(id_chantier, '0') AS id_chantier, CAST(max(coalesce(zone, 0)) AS BIGINT) AS zone
  FROM chantiers GROUP BY 1
), batch AS (
  SELECT coalesce(id_chantier, '0') AS id_chantier, CAST(max(coalesce(zone, 0)) AS BIGINT) AS zone
  FROM chantiers_maj GROUP BY 1
)
SELECT * FROM base WHERE id_chantier NOT IN (SELECT id_chantier FROM batch)
UNION ALL
SELECT * FROM batch
"""

# Audit of a two-step refresh (landed tables, then update batches) and the
# reference checks on the final tables. Of each table, the outcomes add up to the rows read.
TIMESHEET_REFRESH_AUDIT_SQL = """
WITH landed AS (
  SELECT 'initial' AS lot, 'employes' AS table_name, CAST(coalesce(id_employe, 0) AS VARCHAR) AS id,
         coalesce(id_employe, 0) = 0 AS rejected, NULL AS place FROM employes
  UNION ALL SELECT 'maj', 'employes', CAST(coalesce(id_employe, 0) AS VARCHAR), coalesce(id_employe, 0) = 0, NULL FROM employes_maj
  UNION ALL SELECT 'initial', 'chantiers', coalesce(id_chantier, '0'), false, NULL FROM chantiers
  UNION ALL SELECT 'maj', 'chantiers', coalesce(id_chantier, '0'), false, NULL FROM chantiers_maj
  UNION ALL SELECT 'initial', 'pointages', concat_ws('|', id_employe, date, coalesce(id_chantier, '0')),
         coalesce(id_employe, 0) = 0 OR date IS NULL,
         {'at': loaded_at, 'file': source_file, 'line': source_row} FROM pointages
  UNION ALL SELECT 'maj', 'pointages', concat_ws('|', id_employe, date, coalesce(id_chantier, '0')),
         coalesce(id_employe, 0) = 0 OR date IS NULL,
         {'at': loaded_at, 'file': source_file, 'line': source_row} FROM pointages_corrections
), keys AS (
  SELECT lot, table_name, id, count(*) AS n, max(place) AS place FROM landed WHERE NOT rejected GROUP BY 1, 2, 3
), marked AS (
  SELECT k.lot, k.table_name, CASE WHEN o.id IS NULL THEN 'inserted' WHEN o.place > k.place THEN 'outdated'
         ELSE 'replaced' END AS outcome
  FROM keys k LEFT JOIN keys o ON k.lot = 'maj' AND o.lot = 'initial' AND o.table_name = k.table_name AND o.id = k.id
), counts AS (
  SELECT lot, table_name, outcome, 1 AS n FROM marked
  UNION ALL SELECT lot, table_name, 'repeated', n - 1 FROM keys
  UNION ALL SELECT lot, table_name, 'rejected', 1 FROM landed WHERE rejected
  UNION ALL SELECT lot, table_name, outcome, 0
  FROM (VALUES ('initial'), ('maj')) l(lot), (VALUES ('employes'), ('chantiers'), ('pointages')) t(table_name),
       (VALUES ('inserted'), ('replaced'), ('outdated'), ('repeated'), ('rejected')) o(outcome)
), entries AS (
  SELECT DISTINCT coalesce(id_employe, 0) AS id_employe, date, coalesce(id_chantier, '0') AS id_chantier
  FROM (SELECT id_employe, date, id_chantier FROM pointages
        UNION ALL SELECT id_employe, date, id_chantier FROM pointages_corrections)
  WHERE coalesce(id_employe, 0) <> 0 AND date IS NOT NULL
), staff AS (
  SELECT DISTINCT id_employe AS id FROM (SELECT id_employe FROM employes UNION ALL SELECT id_employe FROM employes_maj)
  WHERE coalesce(id_employe, 0) <> 0
), sites AS (
  SELECT DISTINCT coalesce(id_chantier, '0') AS id
  FROM (SELECT id_chantier FROM chantiers UNION ALL SELECT id_chantier FROM chantiers_maj)
)
SELECT lot, table_name, outcome, CAST(sum(n) AS BIGINT) AS rows FROM counts GROUP BY 1, 2, 3
UNION ALL SELECT 'controle', 'pointages', 'employe inconnu', count(*) FROM entries
  WHERE id_employe NOT IN (SELECT id FROM staff)
UNION ALL SELECT 'controle', 'pointages', 'chantier inconnu', count(*) FROM entries
  WHERE id_chantier <> 'abs' AND id_chantier NOT IN (SELECT id FROM sites)
UNION ALL SELECT 'controle', 'pointages', 'employe sans heures', count(*) FROM staff
  WHERE id NOT IN (SELECT id_employe FROM entries)
"""

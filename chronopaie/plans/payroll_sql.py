"""The payroll tables restated in plain SQL (DuckDB dialect).

The texts read ``pointages``, ``employes``, ``chantiers`` and their later
batches as views and return the rows of the job of the same name, with
the default rules (meal from 5 hours, overtime above 35 hours a week, weeks
split at month ends). Tests compare them with the DataFrame plans.
"""

# Entries as stored after loading both batches: filled, dated, employee known,
# one row per key, the latest landing winning.
_ENTRIES = """
WITH landed AS (
  SELECT * FROM pointages
  UNION ALL BY NAME
  SELECT * FROM pointages_corrections
), prepared AS (
  SELECT loaded_at, source_file, source_row, date,
         coalesce(id_employe, 0) AS id_employe,
         coalesce(id_chantier, '0') AS id_chantier,
         coalesce(CASE WHEN isnan(nb_heure) THEN NULL ELSE nb_heure END, 0.0) AS nb_heure,
         coalesce(chauffeur, 0) AS chauffeur, coalesce(trajet, 0) AS trajet,
         coalesce(transport, 0) AS transport
  FROM landed
  WHERE coalesce(id_employe, 0) <> 0 AND date IS NOT NULL
), entries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_employe, date, id_chantier
                                 ORDER BY loaded_at DESC, source_file DESC, source_row DESC) AS rn
    FROM prepared) WHERE rn = 1
), sites AS (
  SELECT coalesce(id_chantier, '0') AS site, max(zone) AS zone FROM (
    SELECT id_chantier, zone FROM chantiers c WHERE NOT EXISTS (
      SELECT 1 FROM chantiers_maj m WHERE m.id_chantier IS NOT DISTINCT FROM c.id_chantier)
    UNION ALL SELECT id_chantier, zone FROM chantiers_maj) GROUP BY 1
), roster AS (
  SELECT id_employe, coalesce(min(prenom), '0') AS prenom, coalesce(min(nom), '0') AS nom
  FROM (
    SELECT id_employe, prenom, nom FROM employes e WHERE NOT EXISTS (
      SELECT 1 FROM employes_maj m WHERE m.id_employe IS NOT DISTINCT FROM e.id_employe)
    UNION ALL SELECT id_employe, prenom, nom FROM employes_maj)
  WHERE id_employe IS NOT NULL GROUP BY id_employe
), days AS (
  SELECT e.id_employe, e.date,
         coalesce(sum(e.nb_heure), 0.0) AS heures,
         CAST(coalesce(max(e.chauffeur), 0) AS BIGINT) AS chauffeur,
         CAST(coalesce(max(e.trajet), 0) AS BIGINT) AS trajet,
         CAST(coalesce(max(e.transport), 0) AS BIGINT) AS transport,
         CAST(coalesce(max(s.zone), 0) AS BIGINT) AS zone
  FROM entries e LEFT JOIN sites s ON e.id_chantier IS NOT DISTINCT FROM s.site
  WHERE e.id_chantier IS DISTINCT FROM 'abs'
  GROUP BY e.id_employe, e.date
), daily AS (
  SELECT d.id_employe, r.prenom, r.nom,
         CAST(year(d.date) AS INT) AS annee, CAST(month(d.date) AS INT) AS mois_num,
         ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
          'septembre', 'octobre', 'novembre', 'décembre'][month(d.date)] AS mois,
         CAST(weekofyear(d.date) AS INT) AS semaine, d.date, d.heures,
         d.chauffeur, d.trajet, d.transport,
         CASE WHEN round(d.heures, 9) < 5 THEN 0 ELSE 1 END AS repas, d.zone
  FROM days d JOIN roster r ON d.id_employe = r.id_employe
), weekly AS (
  SELECT id_employe, prenom, nom, annee, mois_num, mois, semaine, min(date) AS debut,
         sum(heures) AS heures, CAST(sum(chauffeur) AS BIGINT) AS chauffeur,
         CAST(sum(trajet) AS BIGINT) AS trajet, CAST(sum(transport) AS BIGINT) AS transport,
         CAST(sum(repas) AS BIGINT) AS repas, greatest(sum(heures) - 35, 0.0) AS heures_supp
  FROM daily GROUP BY id_employe, prenom, nom, annee, mois_num, mois, semaine
)
"""

# Per roster member and day.
DAILY_TIMESHEET_SQL = _ENTRIES + "SELECT * FROM daily"

# Per roster member and week (split at month ends), with overtime.
WEEKLY_OVERTIME_SQL = _ENTRIES + "SELECT * FROM weekly"

# Per roster member and month.
MONTHLY_PAYROLL_SQL = _ENTRIES + """
SELECT id_employe, prenom, nom, annee, mois_num, mois, sum(heures) AS heures,
       CAST(sum(chauffeur) AS BIGINT) AS chauffeur, CAST(sum(trajet) AS BIGINT) AS trajet,
       CAST(sum(transport) AS BIGINT) AS transport, CAST(sum(repas) AS BIGINT) AS repas,
       sum(heures_supp) AS heures_supp
FROM weekly GROUP BY id_employe, prenom, nom, annee, mois_num, mois
"""

# Per roster member, month and zone.
ZONE_ALLOWANCES_SQL = _ENTRIES + """
SELECT id_employe, prenom, nom, annee, mois_num, mois, zone,
       CAST(sum(chauffeur) AS BIGINT) AS chauffeur, CAST(sum(trajet) AS BIGINT) AS trajet,
       CAST(sum(transport) AS BIGINT) AS transport
FROM daily GROUP BY id_employe, prenom, nom, annee, mois_num, mois, zone
"""

# Per site and month, over all employees.
SITE_HOURS_SQL = _ENTRIES + """
SELECT id_chantier, CAST(year(date) AS INT) AS annee, CAST(month(date) AS INT) AS mois_num, sum(nb_heure) AS nb_heure,
       CAST(sum(chauffeur) AS BIGINT) AS chauffeur, CAST(sum(trajet) AS BIGINT) AS trajet,
       CAST(sum(transport) AS BIGINT) AS transport
FROM entries WHERE id_chantier <> 'abs' GROUP BY 1, 2, 3
"""

"""Reference SQL (DuckDB dialect) for the attendance audits and the weekly stream result."""

from __future__ import annotations

from panelwise.plans.ingest_sql import _strip

_LESSON_DATES = """lessons AS (
  SELECT "IdDiarioAula",
    CAST(coalesce(TRY_STRPTIME("DataAula", '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME("DataAula", '%Y-%m-%d')) AS DATE) AS d
  FROM tb_diario_aula
  WHERE regexp_full_match("DataAula", '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
),
joined AS (
  SELECT f.*, l.d, CAST(timezone('UTC', f."DataRegistro") AS DATE) AS reg
  FROM tb_diario_frequencia f JOIN lessons l USING ("IdDiarioAula")
  WHERE l.d IS NOT NULL
)"""

REGISTRATION_LAG_AUDIT_SQL = f"""WITH {_LESSON_DATES}
SELECT CAST(year(d) AS INTEGER) AS ano_referencia, count(*) AS records,
       count_if(date_diff('day', d, reg) > 30) AS late_records,
       count_if(year(reg) > year(d)) AS next_year_records,
       CAST(max(date_diff('day', d, reg)) AS INTEGER) AS max_lag_days
FROM joined GROUP BY 1"""

WEEKLY_ATTENDANCE_SQL = f"""WITH {_LESSON_DATES}
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS records,
       count_if({_strip('upper("StPresencaFalta")')} = 'P') AS present,
       count_if(starts_with({_strip('upper("StPresencaFalta")')}, 'F')) AS absent,
       count_if("StPresencaFalta" IS NULL) AS no_status
FROM joined GROUP BY 1"""

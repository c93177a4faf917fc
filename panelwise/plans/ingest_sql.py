"""Reference SQL (DuckDB dialect) for the ingest jobs, over the raw tables as views.

These state the expected results in plain SQL, independently of the Spark
plans, and the tests compare both.  The alias tables are generated from the
same preset the jobs use.
"""

from __future__ import annotations

from panelwise import config


def _alias_values(aliases: dict) -> str:
    return ",\n      ".join(f"({y}, '{h}', '{t}')" for y, m in aliases.items() for h, t in m.items())


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\x{{00a0}}]+|[\\s\\x{{00a0}}]+$', '', 'g')"


def _typed(field: str, expr: str) -> str:
    if field in config.NUMERIC_COLUMNS:
        return f"{_num(expr)} AS {field}"
    if field in ("ra", "nome"):
        return f"{_strip(expr)} AS {field}"
    return f"{expr} AS {field}"


_SHEET_FIELDS = sorted({t for m in config.SHEET_ALIASES.values() for t in m.values()})


def _canonical_select(values: dict[str, str], period: str) -> str:
    cols = []
    for c in config.CANONICAL_COLUMNS:
        if c == config.PERIOD:
            cols.append(f"CAST({period} AS INTEGER) AS {c}")
        elif c in values:
            cols.append(_typed(c, values[c]))
        else:
            kind = "DOUBLE" if c in config.NUMERIC_COLUMNS else "VARCHAR"
            cols.append(f"CAST(NULL AS {kind}) AS {c}")
    return ",\n    ".join(cols)


# Sheet rows -> canonical rows with (priority, pos, source, part) ordering.
SHEET_ROWS_CTE = f"""
sheet_aliases(y, h, target) AS (VALUES
      {_alias_values(config.SHEET_ALIASES)}
),
sheet_cells AS (
  SELECT workbook, sheet, row_no,
         CAST(regexp_extract(sheet, '(20\\d\\d)', 1) AS INTEGER) AS y,
         unnest(cells) AS c, generate_subscripts(cells, 1) AS pos
  FROM assessment_sheets
),
sheet_mapped AS (
  SELECT s.workbook, s.sheet, s.row_no, s.y, s.pos, s.c.value AS value, a.target
  FROM sheet_cells s JOIN sheet_aliases a
    ON a.y = s.y
   AND a.h = regexp_replace(regexp_replace(strip_accents(lower({_strip('s.c.header')})), '[^\\x00-\\x7F]', '', 'g'), '\\s+', ' ', 'g')
),
sheet_first AS (
  SELECT m.* FROM sheet_mapped m
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet, row_no, target ORDER BY pos) = 1
),
sheet_wide AS (
  SELECT r.workbook, r.sheet, r.row_no, CAST(regexp_extract(r.sheet, '(20\\d\\d)', 1) AS INTEGER) AS y,
    {", ".join(f"max(f.value) FILTER (WHERE f.target = '{t}') AS f_{t}" for t in _SHEET_FIELDS)}
  FROM (SELECT DISTINCT workbook, sheet, row_no FROM assessment_sheets) r
  LEFT JOIN sheet_first f USING (workbook, sheet, row_no)
  GROUP BY ALL
),
sheet_rows AS (
  SELECT
    {_canonical_select({t: f"f_{t}" for t in _SHEET_FIELDS}, "y")},
    2 AS priority, row_no AS pos, workbook AS source, sheet AS part
  FROM sheet_wide
  WHERE f_ra IS NOT NULL
)"""


def _legacy_year(year: int) -> str:
    mapping = config.LEGACY_ALIASES[year]
    values = {t: f'"{s.upper()}"' for s, t in mapping.items() if s != "nome"}
    values["nome"] = '"NOME"'
    values["ra"] = ("CASE WHEN regexp_full_match(" + _strip('"NOME"') + ", '(?i)aluno[-_ ]?(\\d+)') "
                    "THEN 'RA-' || regexp_extract(" + _strip('"NOME"') + ", '(?i)aluno[-_ ]?(\\d+)', 1) "
                    "ELSE " + _strip('"NOME"') + " END")
    return (f"SELECT\n    {_canonical_select(values, str(year))},\n"
            f"    1 AS priority, \"ROW_NO\" AS pos, '' AS source, '' AS part\n"
            f"  FROM legacy_wide WHERE \"NOME\" IS NOT NULL")


LEGACY_ROWS_CTE = "legacy_rows AS (\n  " + "\n  UNION ALL\n  ".join(_legacy_year(y) for y in config.LEGACY_ALIASES) + "\n)"

_CANON = ", ".join(config.CANONICAL_COLUMNS)

_ERRORS = "list_sort(list_filter([" + ", ".join(
    ["CASE WHEN coalesce(" + _strip("ra") + ", '') = '' THEN 'ra' END",
     f"CASE WHEN ano_referencia IS NULL OR ano_referencia < {config.PERIOD_RANGE[0]} "
     f"OR ano_referencia > {config.PERIOD_RANGE[1]} THEN 'ano_referencia' END"]
    + [f"CASE WHEN {c} < {lo} OR {c} > {hi} THEN '{c}' END" for c, (lo, hi) in config.MEASURE_RANGES.items()]
) + "], lambda x: x IS NOT NULL))"

RECONCILED_CTE = f"""{SHEET_ROWS_CTE},
{LEGACY_ROWS_CTE},
reconciled AS (
  SELECT {_CANON},
         CASE WHEN priority = 2 THEN '{config.SHEET_SOURCE[0]}' ELSE '{config.LEGACY_SOURCE[0]}' END AS source_system,
         CAST(priority AS INTEGER) AS source_priority
  FROM (SELECT * FROM sheet_rows UNION ALL SELECT * FROM legacy_rows)
  QUALIFY row_number() OVER (PARTITION BY ra, ano_referencia
                             ORDER BY priority DESC, pos DESC, source DESC, part DESC) = 1
),
checked AS (
  SELECT *, {_ERRORS} AS error_fields FROM reconciled
)"""

SILVER_CTE = f"""{RECONCILED_CTE},
silver AS (
  SELECT {", ".join(
      f"CASE WHEN {_strip(c)} = '' THEN NULL ELSE {_strip(c)} END AS {c}" if c in ("fase", "turma")
      else (f"{_strip(c)} AS {c}" if c == "ra" else c) for c in config.CANONICAL_COLUMNS)}
  FROM checked WHERE len(error_fields) = 0
)"""

_GOLD_KEEP = [c for c in config.CANONICAL_COLUMNS if c not in config.GOLD_DROPPED]

GOLD_CTE = f"""{SILVER_CTE},
labelled AS (
  SELECT *,
    ida_next - ida AS delta_ida_next, ian_next - ian AS delta_ian_next,
    defasagem_next - defasagem AS delta_defasagem_next
  FROM (
    SELECT *,
      lead(ida) OVER w AS ida_next, lead(ian) OVER w AS ian_next, lead(defasagem) OVER w AS defasagem_next
    FROM silver WINDOW w AS (PARTITION BY ra ORDER BY ano_referencia)
  )
),
kept AS (
  SELECT {", ".join(_GOLD_KEEP)}, ida_next, ian_next, defasagem_next,
    delta_ida_next, delta_ian_next, delta_defasagem_next,
    CAST(coalesce(delta_ida_next <= -0.7 OR delta_ian_next >= 0.7 OR delta_defasagem_next > 0, false) AS INTEGER) AS target_risco
  FROM labelled
  WHERE ida_next IS NOT NULL OR ian_next IS NOT NULL OR defasagem_next IS NOT NULL
),
medians AS (
  SELECT {", ".join(f"median({c}) AS m_{c}" for c in config.GOLD_FILLED)} FROM kept
),
gold AS (
  SELECT {", ".join(
      (f"CAST(coalesce(k.{c}, m.m_{c}) AS INTEGER) AS {c}" if c == config.PERIOD else f"coalesce(k.{c}, m.m_{c}) AS {c}")
      if c in config.GOLD_FILLED else f"k.{c}" for c in _GOLD_KEEP)},
    k.ida_next, k.ian_next, k.defasagem_next, k.delta_ida_next, k.delta_ian_next, k.delta_defasagem_next,
    k.target_risco
  FROM kept k CROSS JOIN medians m
)"""

_DATE_YEAR = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
              "THEN year(coalesce(TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME({c}, '%Y-%m-%d'))) END")

FEATURES_CTE = f"""key_map AS (
  SELECT DISTINCT "IdAluno",
    CASE WHEN regexp_full_match({_strip('"NomeAluno"')}, '(?i)aluno[-_ ]?(\\d+)')
         THEN 'RA-' || regexp_extract({_strip('"NomeAluno"')}, '(?i)aluno[-_ ]?(\\d+)', 1)
         ELSE {_strip('"NomeAluno"')} END AS ra
  FROM tb_aluno WHERE "NomeAluno" IS NOT NULL AND "IdAluno" IS NOT NULL
),
freq AS (
  SELECT k.ra, CAST({_DATE_YEAR.format(c='a."DataAula"')} AS INTEGER) AS ano_referencia,
    f."IdDiarioFrequencia",
    CASE WHEN f."StPresencaFalta" IS NOT NULL THEN CAST({_strip('upper(f."StPresencaFalta")')} = 'P' AS DOUBLE) END AS p,
    CASE WHEN f."StPresencaFalta" IS NOT NULL THEN CAST(starts_with({_strip('upper(f."StPresencaFalta")')}, 'F') AS DOUBLE) END AS fa
  FROM tb_diario_frequencia f
  LEFT JOIN tb_diario_aula a ON a."IdDiarioAula" = f."IdDiarioAula"
  JOIN key_map k ON k."IdAluno" = f."IdAluno"
),
attendance AS (
  SELECT ra, ano_referencia, count("IdDiarioFrequencia") AS freq_registros,
    avg(p) AS freq_tx_presenca, avg(fa) AS freq_tx_falta
  FROM freq WHERE ano_referencia IS NOT NULL GROUP BY ra, ano_referencia
),
hist AS (
  SELECT "IdAluno", "IdTurma", CAST({_DATE_YEAR.format(c='"DataOcorrencia"')} AS INTEGER) AS ano_referencia
  FROM tb_aluno_turma_historico
),
phase AS (
  SELECT k.ra, h.ano_referencia,
    avg({_num('g."NotaFase"')}) AS fase_nota_media,
    coalesce(sum({_num('g."Faltas"')}), 0) AS fase_faltas_total,
    coalesce(sum({_num('g."QuantAulasDadas"')}), 0) AS fase_aulas_total
  FROM tb_fase_nota_aluno g
  JOIN hist h ON h."IdAluno" = g."IdAluno" AND h."IdTurma" IS NOT DISTINCT FROM g."IdTurma"
  JOIN key_map k ON k."IdAluno" = g."IdAluno"
  WHERE h.ano_referencia IS NOT NULL
  GROUP BY k.ra, h.ano_referencia
),
transcript AS (
  SELECT k.ra, CAST({_num('t."AnoConclusao"')} AS INTEGER) AS ano_referencia,
    avg({_num('t."NotaFinal"')}) AS hist_nota_final_media,
    avg({_num('t."QuantidadeFaltasAnual"')}) AS hist_faltas_anual_media,
    count(DISTINCT t."IdDisciplina") AS hist_disciplinas
  FROM tb_historico_notas t JOIN key_map k ON k."IdAluno" = t."IdAluno"
  WHERE {_num('t."AnoConclusao"')} IS NOT NULL
  GROUP BY ALL
),
rel_keys AS (
  SELECT ra, ano_referencia FROM attendance UNION
  SELECT ra, ano_referencia FROM phase UNION
  SELECT ra, ano_referencia FROM transcript
),
relational AS (
  SELECT k.ra, k.ano_referencia,
    a.freq_registros, a.freq_tx_presenca, a.freq_tx_falta,
    p.fase_nota_media, p.fase_faltas_total, p.fase_aulas_total,
    t.hist_nota_final_media, t.hist_faltas_anual_media, t.hist_disciplinas
  FROM rel_keys k
  LEFT JOIN attendance a USING (ra, ano_referencia)
  LEFT JOIN phase p USING (ra, ano_referencia)
  LEFT JOIN transcript t USING (ra, ano_referencia)
)"""

CONFORM_YEARLY_SHEETS_SQL = f"""WITH {SHEET_ROWS_CTE}
SELECT {_CANON} FROM sheet_rows
QUALIFY row_number() OVER (PARTITION BY ra, ano_referencia ORDER BY pos DESC, source DESC, part DESC) = 1"""

CONFORM_LEGACY_WIDE_SQL = f"""WITH {LEGACY_ROWS_CTE}
SELECT {_CANON} FROM legacy_rows
QUALIFY row_number() OVER (PARTITION BY ra, ano_referencia ORDER BY pos DESC) = 1"""

RECONCILE_SOURCES_SQL = f"""WITH {RECONCILED_CTE}
SELECT * FROM reconciled"""

SILVER_PANEL_SQL = f"""WITH {SILVER_CTE}
SELECT * FROM silver"""

QUARANTINE_ROWS_SQL = f"""WITH {RECONCILED_CTE}
SELECT {_strip('ra')} AS ra, ano_referencia, source_system, error_fields,
       CAST(len(error_fields) AS INTEGER) AS error_count
FROM checked WHERE len(error_fields) > 0"""

LINEAGE_COUNTS_SQL = f"""WITH {RECONCILED_CTE}
SELECT ano_referencia, source_system, count(*) AS rows,
       count(*) FILTER (WHERE len(error_fields) = 0) AS valid_rows,
       count(*) FILTER (WHERE len(error_fields) > 0) AS invalid_rows
FROM checked GROUP BY ALL"""

ATTENDANCE_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM attendance"""

PHASE_GRADE_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM phase"""

TRANSCRIPT_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM transcript"""

RELATIONAL_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM relational"""

ENRICHED_PANEL_SQL = f"""WITH {SILVER_CTE},
{FEATURES_CTE}
SELECT s.*, r.freq_registros, r.freq_tx_presenca, r.freq_tx_falta, r.fase_nota_media,
       r.fase_faltas_total, r.fase_aulas_total, r.hist_nota_final_media,
       r.hist_faltas_anual_media, r.hist_disciplinas
FROM silver s LEFT JOIN relational r USING (ra, ano_referencia)"""

GOLD_PANEL_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold"""

"""Reference SQL (DuckDB dialect) for the profiling, question, evaluation and triage jobs.

Each statement builds Silver and Gold from the raw tables with the ingest
CTEs, then states the report in plain SQL.  Bucket ranks, medians and
quantiles use exact window and aggregate functions.
"""

from __future__ import annotations

from panelwise import config
from panelwise.plans.ingest_sql import GOLD_CTE, SILVER_CTE, _strip

_RECENT = "ano_referencia BETWEEN 2022 AND 2024"
_TRAIN = "ano_referencia BETWEEN 2022 AND 2023"

_NORM = ("regexp_replace(regexp_replace(strip_accents(upper(" + _strip("fase") + ")), "
         "'[\\s\\x{00a0}]+', ' ', 'g'), '\\.0$', '')")
_V = "regexp_replace(regexp_replace(fase_norm, '^FASE\\s*', ''), '^\\s+|\\s+$', '', 'g')"
_DROP0 = "regexp_replace({x}, '^0+([0-9])', '\\1')"


def phase_cte(source: str, out: str = "phased") -> str:
    """CTEs decomposing the ``fase`` text of ``source`` (a relation or a query) into ``out``."""
    return f"""{out}_base AS (
  SELECT *, CASE WHEN fase IS NOT NULL THEN {_NORM} END AS fase_norm FROM {source}
),
{out}_v AS (SELECT *, {_V} AS v FROM {out}_base),
{out} AS (
  SELECT *,
    CASE WHEN fase IS NULL THEN NULL
         WHEN contains(v, 'ALFA') THEN 'ALFA'
         WHEN regexp_full_match(v, '[0-9]+') THEN 'FASE ' || {_DROP0.format(x='v')}
         WHEN regexp_full_match(v, '[0-9]+\\s*[A-Z]') THEN 'FASE ' || {_DROP0.format(x="regexp_extract(v, '^([0-9]+)', 1)")}
         ELSE 'OUTROS/NAO_CLASSIFICADO - ' || fase_norm END AS fase_analitica,
    CASE WHEN fase IS NOT NULL AND NOT contains(v, 'ALFA') AND NOT regexp_full_match(v, '[0-9]+')
              AND regexp_full_match(v, '[0-9]+\\s*[A-Z]')
         THEN {_DROP0.format(x="regexp_extract(v, '^([0-9]+)', 1)")} || regexp_extract(v, '([A-Z])$', 1) END AS turma_extraida,
    CASE WHEN fase IS NULL THEN 'NULO'
         WHEN contains(v, 'ALFA') THEN 'AGRUPAMENTO'
         WHEN regexp_full_match(v, '[0-9]+') THEN 'FASE_SERIE_CICLO'
         WHEN regexp_full_match(v, '[0-9]+\\s*[A-Z]') THEN 'TURMA_MISTURADA_NA_FASE'
         ELSE 'OUTROS/NAO_CLASSIFICADO' END AS tipo_categoria_fase
  FROM {out}_v
)"""


PHASE_CTE = phase_cte(f"(SELECT * FROM silver WHERE {_RECENT})")

_S = f"WITH {SILVER_CTE},\nsilver_recent AS (SELECT * FROM silver WHERE {_RECENT})"
_SP = f"WITH {SILVER_CTE},\n{PHASE_CTE}"
_G = f"WITH {GOLD_CTE},\ngold_recent AS (SELECT * FROM gold WHERE {_RECENT})"


def _bucket(value: str, key: str = "ra, ano_referencia", q: int = 4) -> str:
    """Bucket expression over a relation that has r, n, d columns for ``value``."""
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN n <= 1 OR d <= 1 THEN 1 "
            f"ELSE greatest(1, CAST(ceil((r - 1) * least({q}, d) / (n - 1)) AS INTEGER)) END")


def _ranked(rel: str, value: str) -> str:
    return f"""(SELECT x.*,
        CASE WHEN x.{value} IS NOT NULL THEN row_number() OVER (PARTITION BY x.{value} IS NULL ORDER BY x.{value}, x.ra, x.ano_referencia) END AS r,
        (SELECT count({value}) FROM {rel}) AS n,
        (SELECT count(DISTINCT {value}) FROM {rel}) AS d
      FROM {rel} x)"""


NULL_PROFILE_SQL = f"""{_S},
pcts AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, 100.0 * count_if({c} IS NULL) / count(*) AS pct_null FROM silver" for c in config.CANONICAL_COLUMNS)}
)
SELECT CAST(row_number() OVER (ORDER BY pct_null DESC, column_name) AS INTEGER) AS rank, column_name, pct_null
FROM pcts QUALIFY rank <= 25"""

KEY_AUDIT_SQL = f"""{_G},
silver_recent AS (SELECT * FROM silver WHERE {_RECENT})
SELECT 'silver' AS layer, count(*) AS rows, count(DISTINCT ra) AS students,
       count(*) - count(DISTINCT (ra, ano_referencia)) AS duplicate_keys,
       list_sort(list(DISTINCT ano_referencia)) AS periods FROM silver_recent
UNION ALL
SELECT 'gold', count(*), count(DISTINCT ra), count(*) - count(DISTINCT (ra, ano_referencia)),
       list_sort(list(DISTINCT ano_referencia)) FROM gold_recent"""

DATASET_OVERVIEW_SQL = f"""{_G},
silver_recent AS (SELECT * FROM silver WHERE {_RECENT})
SELECT s.silver_rows, s.silver_students, s.silver_years, g.gold_rows, g.gold_students, g.gold_years,
       s.fases, s.turmas, s.pedras
FROM (SELECT count(*) AS silver_rows, count(DISTINCT ra) AS silver_students, count(DISTINCT ano_referencia) AS silver_years,
             count(DISTINCT fase) AS fases, count(DISTINCT turma) AS turmas, count(DISTINCT pedra) AS pedras
      FROM silver_recent) s,
     (SELECT count(*) AS gold_rows, count(DISTINCT ra) AS gold_students, count(DISTINCT ano_referencia) AS gold_years
      FROM gold_recent) g"""

PHASE_DECOMPOSITION_SQL = f"""{_SP}
SELECT ra, ano_referencia, fase, fase_norm, fase_analitica, turma_extraida, tipo_categoria_fase FROM phased"""

QUALITY_BY_PERIOD_SQL = f"""{_SP}
SELECT ano_referencia, count(*) AS rows, count(DISTINCT fase) AS fase_distinct,
       count(DISTINCT fase_analitica) AS fase_analitica_distinct,
       100.0 * count_if(fase IS NULL) / count(*) AS pct_null_fase,
       100.0 * count_if(ida IS NULL) / count(*) AS pct_null_ida,
       100.0 * count_if(ian IS NULL) / count(*) AS pct_null_ian,
       100.0 * count_if(defasagem IS NULL) / count(*) AS pct_null_defasagem
FROM phased GROUP BY ano_referencia"""

CARDINALITY_REDUCTION_SQL = f"""{_SP}
SELECT count(DISTINCT fase) AS raw_categories, count(DISTINCT fase_analitica) AS standard_categories FROM phased"""

TOP_VALUES_SQL = f"""{_S}
SELECT CAST(row_number() OVER (ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, rows
FROM (SELECT fase AS value, count(*) AS rows FROM silver_recent GROUP BY fase)
QUALIFY rank <= 30"""

VALUES_BY_PERIOD_SQL = f"""{_S}
SELECT ano_referencia, list_sort(list(DISTINCT fase) FILTER (WHERE fase IS NOT NULL)) AS "values"
FROM silver_recent GROUP BY ano_referencia"""

PRESENCE_CROSSTAB_SQL = f"""{_SP},
longf AS (
  SELECT 'fase' AS dimension, coalesce(fase, 'NULO') AS category, ano_referencia FROM phased
  UNION ALL SELECT 'fase_analitica', coalesce(fase_analitica, 'NULO'), ano_referencia FROM phased
  UNION ALL SELECT 'tipo_categoria_fase', coalesce(tipo_categoria_fase, 'NULO'), ano_referencia FROM phased
),
cats AS (SELECT DISTINCT dimension, category FROM longf),
years AS (SELECT DISTINCT ano_referencia FROM phased),
counts AS (SELECT dimension, category, ano_referencia, count(*) AS rows FROM longf GROUP BY ALL)
SELECT c.dimension, c.category, y.ano_referencia, coalesce(n.rows, 0) AS rows
FROM cats c CROSS JOIN years y LEFT JOIN counts n USING (dimension, category, ano_referencia)"""

MAPPING_AUDIT_SQL = f"""{_SP}
SELECT fase_analitica, fase_norm, tipo_categoria_fase, turma_extraida, count(*) AS registros,
       array_to_string(list_sort(list(DISTINCT CAST(ano_referencia AS VARCHAR))), ', ') AS anos
FROM phased GROUP BY ALL"""

LABEL_COVERAGE_SQL = f"""WITH {GOLD_CTE},
s AS (SELECT ano_referencia, count(*) AS registros_silver, count(DISTINCT ra) AS alunos_silver FROM silver GROUP BY 1),
g AS (SELECT ano_referencia, count(*) AS registros_gold, count(DISTINCT ra) AS alunos_gold,
             100.0 * avg(target_risco) AS taxa_risco FROM gold GROUP BY 1)
SELECT s.ano_referencia, registros_silver, alunos_silver, coalesce(registros_gold, 0) AS registros_gold,
       coalesce(alunos_gold, 0) AS alunos_gold, taxa_risco,
       100.0 * coalesce(registros_gold, 0) / registros_silver AS pct_silver_em_gold,
       CASE WHEN s.ano_referencia BETWEEN 2022 AND 2023 THEN '{config.ROLE_TRAIN}'
            WHEN s.ano_referencia = 2024 THEN '{config.ROLE_SCORING}' ELSE '{config.ROLE_DIAGNOSTIC}' END AS uso_modelagem
FROM s LEFT JOIN g USING (ano_referencia)"""

CLASS_BALANCE_SQL = f"""WITH {GOLD_CTE}
SELECT target_risco, count(*) AS registros, 100.0 * count(*) / sum(count(*)) OVER () AS percentual
FROM gold WHERE {_TRAIN} GROUP BY target_risco"""

LABEL_RATE_SQL = f"""WITH {GOLD_CTE}
SELECT ano_referencia, count(*) AS registros, count(DISTINCT ra) AS alunos, 100.0 * avg(target_risco) AS taxa_risco
FROM gold GROUP BY ROLLUP (ano_referencia)"""

QUANTILE_BUCKETS_SQL = f"""{_S},
b AS (SELECT ra, ano_referencia, ida, {_bucket('ida')} AS bucket FROM {_ranked('silver_recent', 'ida')})
SELECT ra, ano_referencia, ida, CASE WHEN bucket IS NOT NULL THEN 'ida_Q' || bucket END AS bucket_label FROM b"""

_MULTI = ["ian", "ida", "ieg", "ips", "ipp", "inde"]


def _multi_label(c: str) -> str:
    return (f"CASE WHEN (SELECT count(DISTINCT {c}) FROM gold_recent) = 1 THEN 'Q1' "
            f"WHEN {c} IS NOT NULL THEN 'Q' || ({_bucket(c)}) END")


def _multi_bucket_cte() -> str:
    parts = []
    for c in _MULTI:
        parts.append(f"m_{c} AS (SELECT ra, ano_referencia, {_multi_label(c)} AS {c}_q FROM {_ranked('gold_recent', c)})")
    join = "m_" + _MULTI[0] + " " + " ".join(f"JOIN m_{c} USING (ra, ano_referencia)" for c in _MULTI[1:])
    parts.append(f"multi AS (SELECT ra, ano_referencia, {', '.join(c + '_q' for c in _MULTI)} FROM {join})")
    return ",\n".join(parts)


QUANTILE_BUCKETS_MULTI_SQL = f"""{_G},
{_multi_bucket_cte()}
SELECT * FROM multi"""

RISK_SEGMENTS_SQL = f"""{_G},
{_multi_bucket_cte()},
seg AS (
  SELECT 'IAN_' || m.ian_q || ' | IDA_' || m.ida_q || ' | IEG_' || m.ieg_q AS segmento, g.target_risco, g.inde
  FROM gold_recent g JOIN multi m USING (ra, ano_referencia)
),
agg AS (
  SELECT segmento, 100.0 * avg(target_risco) AS risco_medio, avg(inde) AS inde_medio, count(*) AS n
  FROM seg WHERE segmento IS NOT NULL GROUP BY segmento HAVING count(*) >= 40
)
SELECT CAST(row_number() OVER (ORDER BY risco_medio DESC, segmento) AS INTEGER) AS posicao, segmento, risco_medio, inde_medio, n
FROM agg QUALIFY posicao <= 10"""

_BANDS = ("CASE WHEN ian IS NULL THEN NULL WHEN ian <= 4 THEN 'Severa' WHEN ian <= 6 THEN 'Moderada' "
          "ELSE 'Adequada' END")
_BAND_LIST = "bands(faixa_ian, o) AS (VALUES ('Severa', 0), ('Moderada', 1), ('Adequada', 2))"

BAND_DISTRIBUTION_SQL = f"""{_S},
{_BAND_LIST},
years AS (SELECT DISTINCT ano_referencia FROM silver_recent),
counts AS (SELECT ano_referencia, {_BANDS} AS faixa_ian, count(*) AS n FROM silver_recent WHERE ian IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT y.ano_referencia, b.faixa_ian, b.o, coalesce(c.n, 0) AS alunos
  FROM years y CROSS JOIN bands b LEFT JOIN counts c ON c.ano_referencia = y.ano_referencia AND c.faixa_ian = b.faixa_ian
)
SELECT ano_referencia, faixa_ian, alunos,
       CASE WHEN sum(alunos) OVER (PARTITION BY ano_referencia) > 0
            THEN 100.0 * alunos / sum(alunos) OVER (PARTITION BY ano_referencia) END AS pct
FROM grid"""

DOMINANT_BAND_SQL = f"""{_S},
{_BAND_LIST},
counts AS (SELECT ano_referencia, {_BANDS} AS faixa_ian, count(*) AS n FROM silver_recent WHERE ian IS NOT NULL GROUP BY ALL)
SELECT ano_referencia, c.faixa_ian AS faixa_predominante, 100.0 * n / sum(n) OVER (PARTITION BY ano_referencia) AS pct
FROM counts c JOIN bands b USING (faixa_ian)
QUALIFY row_number() OVER (PARTITION BY ano_referencia ORDER BY n DESC, b.o) = 1"""

_PHASE_CELLS = f"""{_SP},
cells AS (
  SELECT fase_analitica, ano_referencia, avg(ida) AS ida_medio, count(*) AS qtd_registros
  FROM phased WHERE ida IS NOT NULL AND fase_analitica IS NOT NULL GROUP BY ALL
),
matrix AS (
  SELECT p.fase_analitica, y.ano_referencia, c.ida_medio, coalesce(c.qtd_registros, 0) AS qtd_registros
  FROM (SELECT DISTINCT fase_analitica FROM cells) p CROSS JOIN (SELECT DISTINCT ano_referencia FROM cells) y
  LEFT JOIN cells c USING (fase_analitica, ano_referencia)
)"""

PHASE_YEAR_MATRIX_SQL = f"""{_PHASE_CELLS}
SELECT * FROM matrix"""

MIN_VOLUME_PHASES_SQL = f"""{_PHASE_CELLS}
SELECT * FROM matrix WHERE qtd_registros > 0
  AND fase_analitica IN (SELECT fase_analitica FROM matrix GROUP BY 1 HAVING sum(qtd_registros) >= 10)"""

COMPARABLE_PHASES_SQL = f"""{_PHASE_CELLS}
SELECT fase_analitica, count_if(qtd_registros > 0) AS anos_com_ida, count_if(qtd_registros > 0) >= 2 AS comparavel
FROM matrix GROUP BY fase_analitica"""

PERIOD_TREND_SQL = f"""{_S},
m AS (
  SELECT 'ida' AS indicator, ano_referencia, avg(ida) AS valor_medio FROM silver_recent WHERE ida IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'ipv', ano_referencia, avg(ipv) FROM silver_recent WHERE ipv IS NOT NULL GROUP BY 2
)
SELECT indicator, ano_referencia, valor_medio,
       CASE WHEN indicator = 'ida' THEN arg_max(valor_medio, ano_referencia) OVER (PARTITION BY indicator)
                                      - arg_min(valor_medio, ano_referencia) OVER (PARTITION BY indicator) END AS variacao
FROM m"""

_TRIO = ["ieg", "ida", "ipv"]


def _r(a: str, b: str) -> str:
    if a == b:
        return (f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END")
    return (f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")


INDICATOR_CORRELATIONS_SQL = f"""{_S},
rows3 AS (SELECT * FROM silver_recent WHERE ieg IS NOT NULL AND ida IS NOT NULL AND ipv IS NOT NULL)
{" UNION ALL ".join(f"SELECT '{a}' AS x, '{b}' AS y, {_r(a, b)} AS r FROM rows3" for a in _TRIO for b in _TRIO)}"""

ENGAGEMENT_LINEAR_FIT_SQL = f"""{_S},
rows3 AS (SELECT * FROM silver_recent WHERE ieg IS NOT NULL AND ida IS NOT NULL AND ipv IS NOT NULL)
SELECT 'ida' AS target, CASE WHEN var_pop(ieg) > 0 THEN regr_slope(ida, ieg) END AS slope,
       CASE WHEN var_pop(ieg) > 0 THEN regr_intercept(ida, ieg) END AS intercept, count(*) AS n FROM rows3
UNION ALL
SELECT 'ipv', CASE WHEN var_pop(ieg) > 0 THEN regr_slope(ipv, ieg) END,
       CASE WHEN var_pop(ieg) > 0 THEN regr_intercept(ipv, ieg) END, count(*) FROM rows3"""

_SELF = f"""{_S},
rows3 AS (SELECT * FROM silver_recent WHERE iaa IS NOT NULL AND ida IS NOT NULL AND ieg IS NOT NULL),
b AS (SELECT *, 'IAA_Q' || ({_bucket('iaa')}) AS faixa_iaa FROM {_ranked('rows3', 'iaa')}),
q AS (SELECT faixa_iaa, avg(iaa) AS iaa_media, avg(ida) AS ida_media, avg(ieg) AS ieg_media, count(*) AS n
      FROM b GROUP BY faixa_iaa)"""

SELF_ASSESSMENT_QUARTILES_SQL = f"""{_SELF}
SELECT * FROM q"""

SELF_ASSESSMENT_QUARTILES_LONG_SQL = f"""{_SELF}
SELECT faixa_iaa, n, 'ida_media' AS indicador, ida_media AS valor FROM q
UNION ALL SELECT faixa_iaa, n, 'ieg_media', ieg_media FROM q"""

PSYCHOSOCIAL_QUARTILE_OUTCOMES_SQL = f"""{_G},
rows1 AS (SELECT * FROM gold_recent WHERE ips IS NOT NULL),
b AS (SELECT *, 'IPS_Q' || ({_bucket('ips')}) AS faixa_ips FROM {_ranked('rows1', 'ips')})
SELECT faixa_ips, 100.0 * avg(target_risco) AS risco_medio, avg(delta_ida_next) AS delta_ida_medio, count(*) AS n
FROM b GROUP BY faixa_ips"""

_BAND_ROWS = f"""{_S},
{_BAND_LIST},
br AS (SELECT *, {_BANDS} AS faixa_ian FROM silver_recent WHERE ian IS NOT NULL AND ipp IS NOT NULL)"""

BAND_PROFILE_SQL = f"""{_BAND_ROWS}
SELECT b.faixa_ian, avg(br.ian) AS ian_medio, avg(br.ipp) AS ipp_medio, count(br.ian) AS n
FROM bands b LEFT JOIN br USING (faixa_ian) GROUP BY b.faixa_ian"""

BAND_BOX_STATS_SQL = f"""{_BAND_ROWS},
q AS (SELECT faixa_ian, quantile_cont(ipp, 0.25) AS q1, quantile_cont(ipp, 0.5) AS mediana,
             quantile_cont(ipp, 0.75) AS q3, count(*) AS n FROM br GROUP BY faixa_ian)
SELECT q.faixa_ian, q1, mediana, q3,
       min(ipp) FILTER (WHERE ipp >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(ipp) FILTER (WHERE ipp <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count_if(ipp < q1 - 1.5 * (q3 - q1) OR ipp > q3 + 1.5 * (q3 - q1)) AS outliers, n
FROM br JOIN q USING (faixa_ian) GROUP BY q.faixa_ian, q1, mediana, q3, n"""

PROFILE_COMBINATIONS_SQL = f"""{_S},
rows5 AS (SELECT * FROM silver_recent WHERE ida IS NOT NULL AND ieg IS NOT NULL AND ips IS NOT NULL
          AND ipp IS NOT NULL AND inde IS NOT NULL),
med AS (SELECT median(ida) AS m_ida, median(ieg) AS m_ieg, median(ips) AS m_ips, median(ipp) AS m_ipp FROM rows5),
c AS (
  SELECT 'IDA_' || CASE WHEN ida >= m_ida THEN 'Alto' ELSE 'Baixo' END
      || ' | IEG_' || CASE WHEN ieg >= m_ieg THEN 'Alto' ELSE 'Baixo' END
      || ' | IPS_' || CASE WHEN ips >= m_ips THEN 'Alto' ELSE 'Baixo' END
      || ' | IPP_' || CASE WHEN ipp >= m_ipp THEN 'Alto' ELSE 'Baixo' END AS combinacao, inde
  FROM rows5, med
),
agg AS (SELECT combinacao, avg(inde) AS inde_medio, count(*) AS n FROM c GROUP BY 1 HAVING count(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY inde_medio DESC, combinacao) AS INTEGER) AS posicao, combinacao, inde_medio, n
FROM agg QUALIFY posicao <= 10"""

_CONTRAST = ["ian", "ida", "ieg", "iaa", "ips", "ipp", "ipv", "inde", "defasagem", "delta_ida_next", "delta_ian_next"]

CLASS_CONTRAST_SQL = f"""{_G},
m AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS indicador, avg({c}) FILTER (WHERE target_risco = 0) AS sem_risco_0, avg({c}) FILTER (WHERE target_risco = 1) AS com_risco_1 FROM gold_recent" for c in _CONTRAST)}
)
SELECT indicador, sem_risco_0, com_risco_1, com_risco_1 - sem_risco_0 AS dif_1_menos_0,
       CAST(row_number() OVER (ORDER BY com_risco_1 - sem_risco_0 DESC NULLS LAST, indicador) AS INTEGER) AS posicao
FROM m"""

TIER_TRAJECTORY_SQL = f"""{_G}
SELECT ano_referencia, pedra, avg(inde) AS inde_medio, 100.0 * avg(target_risco) AS risco_medio, count(*) AS n
FROM gold_recent WHERE pedra IS NOT NULL GROUP BY ALL"""

# ------------------------------------------------------------------ evaluation

_SCORED = f"""WITH {GOLD_CTE},
s AS (SELECT target_risco AS label, (10.0 - ieg) / 10.0 AS score FROM gold WHERE {_TRAIN}),
tot AS (SELECT count_if(label = 1) AS P, count_if(label <> 1) AS N FROM s),
d AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM s GROUP BY score),
cum AS (
  SELECT score, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM d
)"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) ELSE 0.0 END"


def _confusion(t: str) -> str:
    return (f"count_if(label <> 1 AND NOT score >= {t}) AS tn, count_if(label <> 1 AND score >= {t}) AS fp, "
            f"count_if(label = 1 AND NOT score >= {t}) AS fn, count_if(label = 1 AND score >= {t}) AS tp")


ROC_AUC_SQL = f"""{_SCORED}
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos * ((N - fp) + 0.5 * neg)) FROM cum, tot) / (P * N) END AS roc_auc,
       P AS positives, N AS negatives
FROM tot"""

AVERAGE_PRECISION_SQL = f"""{_SCORED}
SELECT CASE WHEN P > 0 THEN coalesce((SELECT sum((pos / P) * (tp / (tp + fp))) FROM cum, tot), 0.0) END AS average_precision
FROM tot"""

CONFUSION_MATRIX_SQL = f"""{_SCORED}
SELECT {_confusion('0.4')} FROM s"""

_METRICS = f"""SELECT {_div('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
       {_div('tp', 'tp + fn')} AS recall,
       {_div('2 * (' + _div('tp', 'tp + fp') + ') * (' + _div('tp', 'tp + fn') + ')', '(' + _div('tp', 'tp + fp') + ') + (' + _div('tp', 'tp + fn') + ')')} AS f1"""

BINARY_METRICS_SQL = f"""{_SCORED},
c AS (SELECT {_confusion('0.5')} FROM s),
m AS ({_METRICS}, tp + fp AS flagged FROM c),
auc AS (SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos * ((N - fp) + 0.5 * neg)) FROM cum, tot) / (P * N) END AS roc_auc FROM tot),
ap AS (SELECT CASE WHEN P > 0 THEN coalesce((SELECT sum((pos / P) * (tp / (tp + fp))) FROM cum, tot), 0.0) END AS pr_auc FROM tot)
SELECT accuracy, precision, recall, f1, roc_auc, pr_auc, flagged FROM m, auc, ap"""

ROC_CURVE_SQL = f"""{_SCORED}
SELECT score AS threshold, {_div('fp', 'N')} AS fpr, {_div('tp', 'P')} AS tpr FROM cum, tot"""

PR_CURVE_SQL = f"""{_SCORED}
SELECT score AS threshold, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'P')} AS recall FROM cum, tot"""

_SWEEP = f"""{_SCORED},
grid(threshold) AS (VALUES {", ".join(f"({t})" for t in config.THRESHOLD_GRID)}),
c AS (
  SELECT g.threshold,
    count_if(s.label <> 1 AND NOT s.score >= g.threshold) AS tn, count_if(s.label <> 1 AND s.score >= g.threshold) AS fp,
    count_if(s.label = 1 AND NOT s.score >= g.threshold) AS fn, count_if(s.label = 1 AND s.score >= g.threshold) AS tp
  FROM grid g CROSS JOIN s GROUP BY g.threshold
),
sweep AS (
  SELECT CAST(threshold AS DOUBLE) AS threshold, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
    {_div('2 * (' + _div('tp', 'tp + fp') + ') * (' + _div('tp', 'tp + fn') + ')', '(' + _div('tp', 'tp + fp') + ') + (' + _div('tp', 'tp + fn') + ')')} AS f1,
    {_div('tp + tn', 'tp + tn + fp + fn')} AS accuracy, tp + fp AS flagged, tn, fp, fn, tp
  FROM c
)"""

THRESHOLD_SWEEP_SQL = f"""{_SWEEP}
SELECT * FROM sweep"""

SELECT_THRESHOLD_SQL = f"""{_SWEEP},
flag AS (SELECT max(CAST(recall >= {config.RECALL_FLOOR} AS INTEGER)) AS any_q FROM sweep)
SELECT threshold, precision, recall, f1,
       CASE WHEN any_q = 1 THEN 'recall_minimo' ELSE 'melhor_f1' END AS criterio
FROM sweep, flag WHERE recall >= {config.RECALL_FLOOR} OR any_q = 0
ORDER BY f1 DESC, precision DESC, threshold ASC LIMIT 1"""

CLASS_REPORT_SQL = f"""{_SCORED},
c AS (SELECT {_confusion('0.4')} FROM s),
k AS (
  SELECT {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('tn', 'tn + fn')} AS p0,
         {_div('tn', 'tn + fp')} AS r0, tp + fn AS s1, tn + fp AS s0, {_div('tp + tn', 'tp + tn + fp + fn')} AS acc
  FROM c
),
f AS (SELECT *, {_div('2 * p1 * r1', 'p1 + r1')} AS f1, {_div('2 * p0 * r0', 'p0 + r0')} AS f0 FROM k)
SELECT '0' AS classe, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', {_div('p0 * s0 + p1 * s1', 's0 + s1')}, {_div('r0 * s0 + r1 * s1', 's0 + s1')},
                 {_div('f0 * s0 + f1 * s1', 's0 + s1')}, s0 + s1 FROM f"""

# ------------------------------------------------------------------ triage

_RULE_SCORED = f"""WITH {GOLD_CTE},
both_layers AS (
  SELECT ra, nome, ano_referencia, fase, pedra, ieg, target_risco, '{config.SCORED_HISTORY_TAG}' AS tipo_base_score
  FROM gold WHERE {_TRAIN}
  UNION ALL
  SELECT ra, nome, ano_referencia, fase, pedra, ieg, CAST(NULL AS INTEGER), '{config.SCORED_APPLICATION_TAG}'
  FROM silver WHERE ano_referencia = 2024
),
scored AS (
  SELECT *, (10.0 - ieg) / 10.0 AS score_risco, 0.4 AS threshold_modelo,
         CAST((10.0 - ieg) / 10.0 >= 0.4 AS INTEGER) AS pred_risco_threshold
  FROM both_layers WHERE ieg IS NOT NULL
),
tiered AS (
  SELECT *,
    CASE WHEN score_risco >= greatest({config.HIGH_TIER_FLOOR}, threshold_modelo + {config.HIGH_TIER_MARGIN}) THEN '{config.TIER_HIGH}'
         WHEN score_risco >= threshold_modelo THEN '{config.TIER_WATCH}' ELSE '{config.TIER_ROUTINE}' END AS situacao
  FROM scored
),
acted AS (
  SELECT *, CASE situacao {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.TIER_ACTIONS.items())} END AS acao FROM tiered
)"""

SCORE_SUMMARY_SQL = f"""{_RULE_SCORED}
SELECT tipo_base_score, ano_referencia, count(*) AS registros, count(DISTINCT ra) AS alunos,
       100.0 * avg(score_risco) AS score_medio_pct, sum(pred_risco_threshold) AS alunos_sinalizados,
       100.0 * sum(pred_risco_threshold) / count(*) AS pct_sinalizados, 0.4 AS threshold_modelo
FROM scored GROUP BY ALL"""

RISK_TIERS_SQL = f"""{_RULE_SCORED}
SELECT ra, ano_referencia, score_risco, situacao, acao FROM acted"""

PERIOD_KPIS_SQL = f"""{_RULE_SCORED}
SELECT ano_referencia, count(DISTINCT ra) AS alunos, sum(pred_risco_threshold) AS sinalizados,
       100.0 * sum(pred_risco_threshold) / count(*) AS pct_sinalizados, 100.0 * avg(score_risco) AS score_medio_pct,
       bool_or(target_risco IS NOT NULL) AS tem_rotulo
FROM scored GROUP BY ano_referencia"""

ENTITY_SNAPSHOT_SQL = f"""{_RULE_SCORED}
SELECT ra, ano_referencia, ra || ' - ' || coalesce(nome, 'sem nome') AS rotulo, score_risco,
       100.0 * score_risco AS score_pct, situacao, acao, target_risco IS NOT NULL AS tem_rotulo
FROM acted WHERE ra = 'RA-1' AND ano_referencia = (SELECT max(ano_referencia) FROM acted WHERE ra = 'RA-1')"""

PRIORITY_LIST_SQL = f"""{_RULE_SCORED},
{phase_cte("acted", "pl_phased")}
SELECT ano_referencia, CAST(row_number() OVER (PARTITION BY ano_referencia ORDER BY score_risco DESC, ra) AS INTEGER) AS posicao,
       ra, nome, fase_analitica, pedra, score_risco, situacao, acao
FROM pl_phased QUALIFY posicao <= 20"""

"""Presets for the yearly student-assessment panel.

Everything a job needs to know about the domain lives here as plain data:
the canonical column list, the header aliases of each yearly source, the
row-contract ranges, the label rule and the triage vocabulary.  Operators
take these as parameters, so another panel with other names can reuse the
same code with its own preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Panel key: entity and period.
ENTITY = "ra"
PERIOD = "ano_referencia"
KEY = (ENTITY, PERIOD)

# Canonical Silver columns, in output order.
CANONICAL_COLUMNS = [
    "ra", "nome", "ano_referencia", "fase", "turma", "idade", "genero",
    "ano_ingresso", "instituicao_ensino", "pedra", "inde", "ian", "ida", "ieg",
    "iaa", "ips", "ipp", "ipv", "atingiu_pv", "defasagem", "fase_ideal",
    "matematica", "portugues", "ingles", "escola", "status_ativo",
]

# Canonical fields stored as doubles; every other field except the period is text.
NUMERIC_COLUMNS = [
    "idade", "ano_ingresso", "inde", "ian", "ida", "ieg", "iaa", "ips", "ipp",
    "ipv", "defasagem", "fase_ideal", "matematica", "portugues", "ingles",
]

# Header aliases of the yearly assessment sheets, after header normalisation
# (strip, lower-case, accents folded, white space collapsed) -> canonical field.
SHEET_ALIASES: dict[int, dict[str, str]] = {
    2022: {
        "ra": "ra",
        "nome": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade 22": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 22": "pedra",
        "inde 22": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defas": "defasagem",
        "fase ideal": "fase_ideal",
        "matem": "matematica",
        "portug": "portugues",
        "ingles": "ingles",
    },
    2023: {
        "ra": "ra",
        "nome anonimizado": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 2023": "pedra",
        "inde 2023": "inde",
        "inde 23": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipp": "ipp",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defasagem": "defasagem",
        "fase ideal": "fase_ideal",
        "mat": "matematica",
        "por": "portugues",
        "ing": "ingles",
    },
    2024: {
        "ra": "ra",
        "nome anonimizado": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 2024": "pedra",
        "inde 2024": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipp": "ipp",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defasagem": "defasagem",
        "fase ideal": "fase_ideal",
        "mat": "matematica",
        "por": "portugues",
        "ing": "ingles",
        "escola": "escola",
        "ativo/ inativo": "status_ativo",
        "ativo/ inativo.1": "status_ativo",
    },
}

# Column aliases of the legacy wide export per year, after header
# normalisation -> canonical field.  The 2022 institution reuses the 2021 one
# and the 2020 "years in programme" column feeds the entry year, as in the
# source system.
LEGACY_ALIASES: dict[int, dict[str, str]] = {
    2020: {
        "nome": "nome",
        "instituicao_ensino_aluno_2020": "instituicao_ensino",
        "idade_aluno_2020": "idade",
        "anos_pm_2020": "ano_ingresso",
        "fase_turma_2020": "turma",
        "pedra_2020": "pedra",
        "inde_2020": "inde",
        "ian_2020": "ian",
        "ida_2020": "ida",
        "ieg_2020": "ieg",
        "iaa_2020": "iaa",
        "ips_2020": "ips",
        "ipp_2020": "ipp",
        "ipv_2020": "ipv",
        "ponto_virada_2020": "atingiu_pv",
    },
    2021: {
        "nome": "nome",
        "instituicao_ensino_aluno_2021": "instituicao_ensino",
        "fase_2021": "fase",
        "turma_2021": "turma",
        "pedra_2021": "pedra",
        "inde_2021": "inde",
        "ian_2021": "ian",
        "ida_2021": "ida",
        "ieg_2021": "ieg",
        "iaa_2021": "iaa",
        "ips_2021": "ips",
        "ipp_2021": "ipp",
        "ipv_2021": "ipv",
        "ponto_virada_2021": "atingiu_pv",
        "nivel_ideal_2021": "fase_ideal",
        "defasagem_2021": "defasagem",
    },
    2022: {
        "nome": "nome",
        "instituicao_ensino_aluno_2021": "instituicao_ensino",
        "fase_2022": "fase",
        "turma_2022": "turma",
        "pedra_2022": "pedra",
        "inde_2022": "inde",
        "ian_2022": "ian",
        "ida_2022": "ida",
        "ieg_2022": "ieg",
        "iaa_2022": "iaa",
        "ips_2022": "ips",
        "ipp_2022": "ipp",
        "ipv_2022": "ipv",
        "ponto_virada_2022": "atingiu_pv",
        "nivel_ideal_2022": "fase_ideal",
        "defasagem_2022": "defasagem",
        "nota_mat_2022": "matematica",
        "nota_port_2022": "portugues",
        "nota_ing_2022": "ingles",
        "ano_ingresso_2022": "ano_ingresso",
    },
}

# Source tags used when the two sources are reconciled: (system name, priority).
SHEET_SOURCE = ("nova_2022_2024", 2)
LEGACY_SOURCE = ("antiga_2020_2022", 1)

# Row contract: inclusive ranges of the optional measures (null passes).
MEASURE_RANGES: dict[str, tuple[float, float]] = {
    "idade": (0, 30),
    "ano_ingresso": (1990, 2035),
    "inde": (0, 10),
    "ian": (0, 10),
    "ida": (0, 10),
    "ieg": (0, 10),
    "iaa": (0, 15),
    "ips": (0, 10),
    "ipp": (0, 10),
    "ipv": (0, 15),
    "matematica": (0, 10),
    "portugues": (0, 10),
    "ingles": (0, 10),
}
PERIOD_RANGE = (2020, 2035)


@dataclass(frozen=True)
class Worsening:
    """A change until the next observation that counts as getting worse."""

    measure: str
    # +1 when a rise is worse, -1 when a fall is.
    direction: int
    # Least size of the change; 0 stands for any.
    by: float = 0.0


@dataclass(frozen=True)
class LabelRule:
    """A row is labelled 1 when any of the changes happens until the student's next observation."""

    changes: tuple[Worsening, ...] = (Worsening("ida", -1, 0.7), Worsening("ian", 1, 0.7), Worsening("defasagem", 1))
    # Take next values from the following calendar year only.
    next_year_only: bool = False

    @property
    def measures(self) -> list[str]:
        return [c.measure for c in self.changes]


@dataclass(frozen=True)
class Corrections:
    """Known flaws of the sources and the label that a build can put right; all are off by default."""

    # Leave out legacy student-years that hold nothing beyond name and institution.
    drop_empty_periods: bool = False
    # Of several cells for one field, take the leftmost that holds a value.
    coalesce_aliases: bool = False
    # Fill a winning row's gaps from the other source.
    coalesce_fields: bool = False
    # Label against the following calendar year, not across gaps.
    max_gap: bool = False
    # A falling adequacy indicator is worse, as its bands say.
    ian_queda: bool = False

    def label_rule(self) -> LabelRule:
        ian = Worsening("ian", -1 if self.ian_queda else 1, 0.7)
        changes = tuple(ian if c.measure == "ian" else c for c in LabelRule().changes)
        return LabelRule(changes, next_year_only=self.max_gap)


# Gold drops these Silver columns and median-fills these.
GOLD_DROPPED = ["fase_ideal", "atingiu_pv", "escola", "status_ativo", "ingles"]
GOLD_FILLED = ["ian", "ida", "ieg", "iaa", "ips", "inde", "defasagem", "ano_referencia"]

# Model features.
NUMERIC_FEATURES = [
    "ano_referencia", "idade", "ano_ingresso", "inde", "ian", "ida", "ieg",
    "iaa", "ips", "ipp", "ipv", "defasagem", "matematica", "portugues",
]
CATEGORICAL_FEATURES = ["genero", "instituicao_ensino", "pedra", "fase_analitica"]
LEAKAGE_COLUMNS = [
    "ida_next", "ian_next", "defasagem_next",
    "delta_ida_next", "delta_ian_next", "delta_defasagem_next",
]

# Modelling years: labelled history used for training, and the scoring year.
TRAIN_PERIODS = (2022, 2023)
SCORING_PERIOD = 2024
ANALYSIS_PERIODS = (2022, 2024)

# Tags of the two parts of a scored table.
SCORED_HISTORY_TAG = "historico_rotulado_2022_2023"
SCORED_APPLICATION_TAG = "aplicacao_2024_sem_target"

# Roles of each year in the modelling flow.
ROLE_TRAIN = "treino/teste"
ROLE_SCORING = "scoring sem target"
ROLE_DIAGNOSTIC = "diagnóstico"

# Level-adequacy bands of ian: right-closed upper edges and names, most severe first.
IAN_BANDS = [(4.0, "Severa"), (6.0, "Moderada"), (None, "Adequada")]

# Triage tiers and the action recommended for each.
TIER_HIGH = "Prioridade alta"
TIER_WATCH = "Atenção"
TIER_ROUTINE = "Monitorar"
TIER_ACTIONS = {
    "Prioridade alta": "Avaliar primeiro e combinar leitura pedagógica, psicossocial e psicopedagógica.",
    "Atenção": "Acompanhar de perto e verificar sinais recentes de queda ou dificuldade.",
    "Monitorar": "Manter acompanhamento de rotina.",
}
DEFAULT_THRESHOLD = 0.4
HIGH_TIER_FLOOR = 0.70
HIGH_TIER_MARGIN = 0.20

# Direction of each indicator when explaining a score: +1 higher is better,
# -1 higher is worse.  Features absent here are read as neutral.
FACTOR_DIRECTIONS = {
    "inde": 1, "ian": 1, "ida": 1, "ieg": 1, "iaa": 1, "ips": 1, "ipp": 1,
    "ipv": 1, "matematica": 1, "portugues": 1,
    "defasagem": -1, "idade": -1,
}
# Features never explained (calendar columns).
FACTOR_SKIPPED = ["ano_referencia", "ano_ingresso"]
FACTOR_NEUTRAL_STD_SHARE = 0.15
FACTOR_NEUTRAL_MIN = 0.2
FACTOR_CLASS_ORDER = {"attention": 0, "neutral": 1, "positive": 2}

# What staff read on a factor's card: its name and a hint on what it is.
FACTOR_TEXTS = {
    "idade": ("Idade", "Anos completos no ano de referência."),
    "inde": ("Índice geral do aluno", "Resume os demais indicadores em uma só nota."),
    "ian": ("Adequação ao nível", "Diz se a fase do aluno combina com a sua idade escolar."),
    "ida": ("Desempenho acadêmico", "Vem das notas nas avaliações do ano."),
    "ieg": ("Engajamento", "Mede a participação e a entrega de tarefas."),
    "iaa": ("Autoavaliação", "É como o próprio aluno se avalia."),
    "ips": ("Aspectos psicossociais", "Reúne a leitura da equipe sobre convívio e família."),
    "ipp": ("Aspectos psicopedagógicos", "Reúne a leitura da equipe sobre o modo de aprender."),
    "ipv": ("Ponto de virada", "Mostra quanto o aluno se apropriou do programa."),
    "defasagem": ("Defasagem", "Compara a fase atual com a fase ideal."),
    "matematica": ("Matemática", "Nota de matemática no ano."),
    "portugues": ("Português", "Nota de português no ano."),
}
FACTOR_READINGS = {"attention": "Pede atenção", "neutral": "Dentro do esperado", "positive": "Sinal favorável"}

# Threshold grid and recall floor for choosing an operating point.
THRESHOLD_GRID = [0.3, 0.4, 0.5, 0.6, 0.7]
RECALL_FLOOR = 0.80


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the risk model."""

    num_trees: int = 500
    min_instances_per_node: int = 2
    # MLlib's own maximum, so that only the leaf size ends a tree.
    max_depth: int = 30
    max_bins: int = 64
    seed: int = 42
    feature_subset: str = "sqrt"


@dataclass(frozen=True)
class SplitParams:
    test_share: float = 0.25
    seed: int = 42


@dataclass(frozen=True)
class PanelPreset:
    """All parameters of the student panel, bundled."""

    sheet_aliases: dict = field(default_factory=lambda: SHEET_ALIASES)
    legacy_aliases: dict = field(default_factory=lambda: LEGACY_ALIASES)
    label_rule: LabelRule = field(default_factory=LabelRule)
    forest: ForestParams = field(default_factory=ForestParams)
    split: SplitParams = field(default_factory=SplitParams)


DEFAULT_PRESET = PanelPreset()

# Names of the raw tables a run reads.
SHEETS_TABLE = "assessment_sheets"
LEGACY_TABLE = "legacy_wide"
FILES_TABLE = "source_files"
STUDENTS_TABLE = "tb_aluno"
LESSONS_TABLE = "tb_diario_aula"
ATTENDANCE_TABLE = "tb_diario_frequencia"
PHASE_GRADES_TABLE = "tb_fase_nota_aluno"
CLASS_HISTORY_TABLE = "tb_aluno_turma_historico"
TRANSCRIPT_TABLE = "tb_historico_notas"
OPERATIONAL_TABLES = [
    STUDENTS_TABLE, LESSONS_TABLE, ATTENDANCE_TABLE, PHASE_GRADES_TABLE,
    CLASS_HISTORY_TABLE, TRANSCRIPT_TABLE,
]

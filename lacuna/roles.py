"""Column roles of the survey sheets, read from the ``variable_roles`` table.

The role table is metadata with one row per survey column, so it is small
and fixed in size; it is collected once and turned into ordered name lists
that every operator takes as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

WAVE = "wave"

# Sheet table name -> survey year used as the wave tag.
SHEET_WAVES = {"survey_fy22": "2022", "survey_fy23": "2023"}
# Sheet table name -> presence flag column in variable_roles.
SHEET_FLAGS = {"survey_fy22": "in_fy22", "survey_fy23": "in_fy23"}


@dataclass(frozen=True)
class RoleRow:
    variable: str
    role: str
    declared_incomplete: bool
    in_fy22: bool
    in_fy23: bool
    position: int


@dataclass(frozen=True)
class Roles:
    rows: tuple[RoleRow, ...]

    def of(self, *roles: str) -> list[str]:
        """Variables with any of the roles, in position order."""
        return [r.variable for r in self.rows if r.role in roles]

    @property
    def identifiers(self) -> list[str]:
        return self.of("identifier")

    @property
    def response(self) -> str:
        return self.of("response")[0]

    @property
    def measures(self) -> list[str]:
        """Analysed measures: the response, then the measure columns."""
        return self.of("response", "measure")

    @property
    def frame_measures(self) -> list[str]:
        """Measures that enter imputation and models (the response excluded)."""
        return self.of("measure")

    @property
    def numeric(self) -> list[str]:
        """Every column read as a number."""
        return self.of("response", "measure", "extra_measure")

    @property
    def yes_no(self) -> list[str]:
        return self.of("yes_no")

    @property
    def categoricals(self) -> list[str]:
        """yes/no, flag and multilevel columns, without the wave."""
        return self.of("yes_no", "flag", "multilevel")

    @property
    def categoricals_with_wave(self) -> list[str]:
        return self.categoricals + [WAVE]

    @property
    def analysed(self) -> list[str]:
        """Analysed variables: measures, then categoricals, wave last."""
        return self.of("response", "measure", "yes_no", "flag", "multilevel") + [WAVE]

    @property
    def text_columns(self) -> list[str]:
        return self.identifiers + self.categoricals_with_wave

    @property
    def frame_columns(self) -> list[str]:
        """Imputation frame in output order: categoricals, wave, measures."""
        return self.categoricals_with_wave + self.frame_measures

    @property
    def frame_by_position(self) -> list[str]:
        """Imputation frame in analysis order: measures, categoricals, wave."""
        return self.frame_measures + self.categoricals_with_wave

    @property
    def dropped(self) -> list[str]:
        return self.of("dropped")

    def present_in(self, sheet: str) -> list[str]:
        flag = SHEET_FLAGS[sheet]
        return [r.variable for r in self.rows if getattr(r, flag)]

    def merged_columns(self) -> list[str]:
        """Column order of the merged survey table."""
        ids = self.identifiers
        return ([ids[0]] + self.of("system") + [WAVE] + ids[1:] + self.numeric
                + self.categoricals + self.of("unlisted"))


def load_roles(spark: SparkSession, folder: str) -> Roles:
    table = spark.read.parquet(f"{folder}/variable_roles.parquet")
    rows = sorted(
        (RoleRow(r.variable, r.role, bool(r.declared_incomplete), bool(r.in_fy22),
                 bool(r.in_fy23), int(r.position)) for r in table.collect()),
        key=lambda r: r.position,
    )
    return Roles(tuple(rows))

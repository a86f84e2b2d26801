"""Validate rows against named rules. Each rule is a predicate that must be true; null counts as a failure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.arrays import names_where
from agrilake.functions.structs import build_struct

LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def _fails(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules that a row fails, in the order given."""
    return names_where({name: _fails(rule) for name, rule in rules.items()})


def rule_results(df: DataFrame, rules: Mapping[str, Column], id_col: str) -> DataFrame:
    """Return one row per rule with its pass and fail counts and lowest failing id, computed in a single scan."""
    results = [
        build_struct(
            rule_name=name,
            passed_count=F.count_if(rule),
            failed_count=F.count_if(_fails(rule)),
            first_failed_id=F.min(F.when(_fails(rule), F.col(id_col))),
        )
        for name, rule in rules.items()
    ]
    summary = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return summary.withColumn("passed", F.col("failed_count") == 0)


@dataclass(frozen=True)
class CollectionSchema:
    """Schema constraints for a document collection, keyed by dotted field path.

    `required` fields must not be null. Fields in `patterns` must fully match their regex when present.
    Fields in `ranges` must be present and within the inclusive bounds, so their parent struct is also required.
    If that struct is null, only the missing struct is reported.
    """

    required: Sequence[str] = ()
    patterns: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def rules(self) -> dict[str, Column]:
        """Return the constraints as rules named `<field>_required`, `<field>_pattern` and `<field>_invalid`."""
        rules: dict[str, Column] = {}

        def add_rule(path: str, suffix: str, rule: Column) -> None:
            name = f"{path.rpartition('.')[2]}_{suffix}"
            rules[name] = rules[name] & rule if name in rules else rule

        for path in self.required:
            add_rule(path, "required", F.col(path).isNotNull())
        for path, pattern in self.patterns.items():
            add_rule(
                path,
                "pattern",
                F.col(path).isNull() | F.col(path).rlike(rf"\A(?:{pattern})\z"),
            )
        for path, (low, high) in self.ranges.items():
            in_range = F.col(path).between(low, high)
            if parent := path.rpartition(".")[0]:
                add_rule(parent, "required", F.col(parent).isNotNull())
                in_range = F.col(parent).isNull() | in_range
            add_rule(path, "invalid", in_range)
        return rules

"""Cleaning rule sets read from the rule tables.

``excluded_codes`` lists non-product stock codes (exact codes and code
prefixes) and ``country_branches`` maps a country to a sales branch and a
branch to its reporting group.  Both are settings that people keep by hand, a
few dozen rows that do not grow with the data.  They are read once and become
literal expressions, which cost no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BranchPolicy:
    """How accounts of the home country are split and where unmapped ones go."""

    home_country: str = "United Kingdom"
    even_branch: str = "UK North"
    odd_branch: str = "UK South"
    default_branch: str = "Other"
    default_group: str = "International"


@dataclass
class RuleSet:
    exact_codes: tuple[str, ...] = ()
    prefix_codes: tuple[str, ...] = ()
    country_branch: dict[str, str] = field(default_factory=dict)
    branch_group: dict[str, str] = field(default_factory=dict)
    policy: BranchPolicy = field(default_factory=BranchPolicy)

    # ---- non-product codes -------------------------------------------------

    def flag_non_product(self, df: DataFrame, code_col: str = "stock_code", out: str = "is_non_product") -> DataFrame:
        """Add ``out``: the code equals an exact rule or starts with a prefix rule.

        A NULL code matches nothing and stays.
        """
        return df.withColumn(out, self.non_product_expr(F.col(code_col)))

    def non_product_expr(self, code: Column) -> Column:
        # One anchored regular expression, so the (normalised) code expression
        # is evaluated once per row even after Catalyst inlines it into filters.
        alternatives = [f"\\Q{c}\\E$" for c in self.exact_codes] + [f"\\Q{p}\\E" for p in self.prefix_codes]
        if not alternatives:
            return F.lit(False)
        pattern = "^(?:" + "|".join(alternatives) + ")"
        return F.coalesce(code.rlike(pattern), F.lit(False))

    # ---- branches ------------------------------------------------------------

    def assign_branch(self, df: DataFrame, country_col: str = "country", customer_col: str = "customer_id") -> DataFrame:
        """Add ``branch`` and ``branch_group`` from the (already stripped) country."""
        p = self.policy
        mapped = self.country_branch_expr(F.col(country_col))
        home = F.col(country_col) == F.lit(p.home_country)
        parity = F.pmod(F.col(customer_col), F.lit(2))
        branch = (
            F.when(home & (parity == 0), F.lit(p.even_branch))
            .when(home & (parity == 1), F.lit(p.odd_branch))
            .otherwise(F.coalesce(mapped, F.lit(p.default_branch)))
        )
        df = df.withColumn("branch", branch)
        return df.withColumn("branch_group", self.branch_group_expr(F.col("branch")))

    def country_branch_expr(self, country: Column) -> Column:
        if not self.country_branch:
            return F.lit(None).cast("string")
        mapping = F.create_map(*[F.lit(x) for kv in sorted(self.country_branch.items()) for x in kv])
        return F.try_element_at(mapping, country)

    def branch_group_expr(self, branch: Column) -> Column:
        p = self.policy
        groups = dict(self.branch_group)
        groups.setdefault(p.even_branch, p.even_branch)
        mapping = F.create_map(*[F.lit(x) for kv in sorted(groups.items()) for x in kv])
        return F.coalesce(F.try_element_at(mapping, branch), F.lit(p.default_group))


def load_rules(
    excluded_codes: DataFrame, country_branches: DataFrame, policy: BranchPolicy | None = None
) -> RuleSet:
    """Build a rule set from the two rule tables."""
    codes = excluded_codes.select("code", "match_kind").where("code is not null").collect()
    branches = country_branches.select("country", "branch", "branch_group").collect()
    group_of: dict[str, str] = {}
    for r in branches:
        if r["branch"] is not None and r["branch_group"] is not None:
            group_of[r["branch"]] = max(group_of.get(r["branch"], r["branch_group"]), r["branch_group"])
    return RuleSet(
        exact_codes=tuple(sorted({r["code"] for r in codes if r["match_kind"] == "exact"})),
        prefix_codes=tuple(sorted({r["code"] for r in codes if r["match_kind"] == "prefix"})),
        country_branch={r["country"]: r["branch"] for r in branches if r["country"] is not None},
        branch_group=group_of,
        policy=policy or BranchPolicy(),
    )

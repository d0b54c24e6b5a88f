"""Group-aware column policies and row filters, exposed as views.

The reader's groups are bound into a SQL function,
``is_account_group_member(group)``, that views call. Because the groups are
literals, Catalyst folds every ``CASE`` at planning time: a column policy
becomes a plain projection and a row policy a plain filter that reaches the
scan. This shapes what a reader sees; it is not access control, since the
caller chooses the groups and can read the base table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lakeshore.functions.text import REDACTED, register_mask_functions
from lakeshore.lake import quote_name, sql_string

MEMBER_FUNCTION = "is_account_group_member"


def register_reader_groups(spark: SparkSession, groups: set[str] | list[str]) -> str:
    """Define ``is_account_group_member(g)`` for this session's reader."""
    items = ", ".join(sql_string(g) for g in sorted(groups))
    array = f"array({items})" if items else "CAST(array() AS ARRAY<STRING>)"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {MEMBER_FUNCTION}(g STRING) "
              f"RETURNS BOOLEAN RETURN array_contains({array}, g)")
    return MEMBER_FUNCTION


def member(group: str) -> str:
    return f"{MEMBER_FUNCTION}({sql_string(group)})"


@dataclass(frozen=True)
class ColumnPolicy:
    """How one column shows for the reader.

    ``show_to``: clear for members of the group, else ``otherwise`` (an SQL
    expression of the column, default the text 'REDACTED').
    ``hide_from``: 'REDACTED' for members of the group, clear for others.
    """

    column: str
    show_to: str | None = None
    hide_from: str | None = None
    otherwise: str | None = None

    def shown(self, is_member: Callable[[str], str] = member) -> str:
        """The SQL expression of what the reader gets."""
        c = quote_name(self.column)
        hidden = f"'{REDACTED}'"
        if self.show_to is not None:
            alt = self.otherwise.format(col=c) if self.otherwise else hidden
            return f"CASE WHEN {is_member(self.show_to)} THEN {c} ELSE {alt} END"
        if self.hide_from is not None:
            return f"CASE WHEN {is_member(self.hide_from)} THEN {hidden} ELSE {c} END"
        return c

    def sql(self) -> str:
        return f"{self.shown()} AS {quote_name(self.column)}"


@dataclass(frozen=True)
class RowPolicy:
    """First matching group rule wins; no match keeps ``default``."""

    rules: list = field(default_factory=list)  # (group, SQL predicate)
    default: bool = True

    def sql(self, is_member: Callable[[str], str] = member) -> str:
        whens = " ".join(f"WHEN {is_member(g)} THEN {p}" for g, p in self.rules)
        return f"CASE {whens} ELSE {'TRUE' if self.default else 'FALSE'} END" if whens else \
            ("TRUE" if self.default else "FALSE")


def create_policy_view(spark: SparkSession, view: str, source: str, columns: list[str],
                       column_policies: list[ColumnPolicy] | None = None,
                       row_policy: RowPolicy | None = None, temporary: bool = True) -> str:
    """``CREATE OR REPLACE [TEMPORARY] VIEW view AS SELECT <policies> FROM
    source [WHERE <row policy>]``."""
    by_col = {p.column: p for p in column_policies or []}
    select = ", ".join(by_col[c].sql() if c in by_col else quote_name(c) for c in columns)
    where = f" WHERE {row_policy.sql()}" if row_policy else ""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS SELECT {select} FROM {source}{where}")
    return view


# The customer views: email shown only to data engineers, address hidden
# from analysts; or email star-masked for everyone but data engineers; and a
# geographic row filter for three groups, open to readers in none of them.
REDACTED_POLICIES = [ColumnPolicy("email_address", show_to="dataeng"),
                     ColumnPolicy("address", hide_from="da")]
MASKED_POLICIES = [ColumnPolicy("email_address", show_to="dataeng", otherwise="datamask({col})"),
                   ColumnPolicy("address", hide_from="da")]
GEO_ROW_POLICY = RowPolicy(rules=[("dataeng", "country = 'Australia'"),
                                  ("da", "country = 'Japan'"),
                                  ("account users", "country = 'USA'")], default=True)


def customer_views(spark: SparkSession, source: str, columns: list[str],
                   groups: set[str]) -> dict[str, str]:
    """Register the reader's groups and the masks, then the three views."""
    register_reader_groups(spark, groups)
    register_mask_functions(spark)
    return {
        "redacted": create_policy_view(spark, "customers_redacted", source, columns,
                                       REDACTED_POLICIES),
        "masked": create_policy_view(spark, "customers_masked", source, columns,
                                     MASKED_POLICIES),
        "geo": create_policy_view(spark, "customers_geo", source, columns,
                                  row_policy=GEO_ROW_POLICY),
    }

"""Reference SQL of a run's tables, as DuckDB CTEs over the source tables.

`run_ctes` returns the CTE chain that mirrors `RunTables`; each report's
reference SQL selects from these names.  When no run date is given, the run
date is derived in SQL exactly as `default_run_date` does.
"""

from __future__ import annotations

import datetime as dt

from hitflow.operators import dimensions as D
from hitflow.operators import facts as FA
from hitflow.operators import identity as I
from hitflow.operators import profiles as P
from hitflow.operators.sqltext import literal, render, with_ctes
from hitflow.operators.staging_sql import STAGED_HITS_SQL

# Run date and run time derived from the feed, in DuckDB.
DEFAULT_AS_OF_SQL = "(SELECT DATE '1970-01-01' + CAST(floor(max(epoch(date_time)) / 86400) AS INTEGER) FROM hit_data)"
DEFAULT_RUN_TS_SQL = "(SELECT to_timestamp((floor(max(epoch(date_time)) / 86400) + 1) * 86400) FROM hit_data)"


class Raw(str):
    """SQL text inserted as is by `fill`."""


def fill(template: str, **params) -> str:
    out = template
    for k, v in params.items():
        out = out.replace("{" + k + "}", v if isinstance(v, Raw) else literal(v))
    return out


def run_params(as_of: dt.date | None = None, run_ts: dt.datetime | None = None) -> dict:
    a = Raw(DEFAULT_AS_OF_SQL) if as_of is None else as_of
    if run_ts is None:
        r = Raw(DEFAULT_RUN_TS_SQL) if as_of is None else dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    else:
        r = run_ts
    return {"as_of": a, "run_ts": r}


def run_ctes(
    as_of: dt.date | None = None, run_ts: dt.datetime | None = None, staging_sql: str = STAGED_HITS_SQL
) -> list[tuple[str, str]]:
    """The run's tables as CTEs; `staging_sql` replaces the staged-hit query (for example a date-filtered feed)."""
    p = run_params(as_of, run_ts)
    def f(sql, **kw):
        return fill(sql, **{**p, **kw})

    return [
        ("stg", f(staging_sql)),
        ("fct_events", f(FA.FCT_EVENTS_SQL)),
        ("fct_sessions", f(FA.FCT_SESSIONS_SQL)),
        ("dim_pages", f(D.DIM_PAGES_SQL)),
        ("dim_devices", f(D.DIM_DEVICES_SQL)),
        ("dim_channels", f(D.DIM_CHANNELS_SQL)),
        ("dim_geos", f(D.DIM_GEOS_SQL)),
        ("dim_campaigns", f(D.DIM_CAMPAIGNS_SQL)),
        ("fct_identity_graph", f(I.IDENTITY_GRAPH_SQL, days=30)),
        ("party_visitor_mapping", f(I.PARTY_VISITOR_MAPPING_SQL, days=30)),
        ("dim_visitor_profiles", f(P.VISITOR_PROFILES_SQL, days=14)),
        ("graph", "SELECT * FROM fct_identity_graph"),
        ("primary_visitor", I.PARTY_PRIMARY_VISITOR_SQL),
        ("dim_party_profiles", f(P.PARTY_PROFILES_SQL, days=30)),
    ]


def over_run(query: str, as_of: dt.date | None = None, run_ts: dt.datetime | None = None, **params) -> str:
    """A report's reference SQL over the run's CTEs, with its parameters filled."""
    p = {**run_params(as_of, run_ts), **params}
    return with_ctes(run_ctes(as_of, run_ts), fill(query, **p))


__all__ = ["Raw", "fill", "over_run", "render", "run_ctes", "run_params"]


def day_before(as_of: dt.date | None = None) -> Raw | dt.date:
    """The day before the run date, as a parameter value."""
    if as_of is None:
        return Raw(f"({DEFAULT_AS_OF_SQL} - 1)")
    return as_of - dt.timedelta(days=1)


def days_before(n: int, as_of: dt.date | None = None) -> Raw | dt.date:
    if as_of is None:
        return Raw(f"({DEFAULT_AS_OF_SQL} - {n})")
    return as_of - dt.timedelta(days=n)


# The first feed date.
FIRST_DATE = Raw("(SELECT min(dt) FROM hit_data)")

# The person (CRM, loyalty or login party) with the most staged hits.
BUSIEST_PARTY_SQL = """(SELECT party_id FROM stg WHERE party_id_source IN ('crm', 'loyalty', 'login')
  GROUP BY party_id ORDER BY count(*) DESC, party_id LIMIT 1)"""

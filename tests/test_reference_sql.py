import datetime as dt

import duckdb
import pytest

from triplewise.plans import jobs
from triplewise.plans.oracle import ORACLE_SQL

TABLES = ("link_lines", "key_shard_lines", "reference_type_lines", "manifest_lines", "release_files", "lookup_responses")
JOBS = {
    "release_catalog": jobs.release_catalog,
    "latest_release": jobs.latest_release,
    "list_release_files": jobs.list_release_files,
    "quarantine_link_lines": jobs.quarantine_link_lines,
    "top_discussed_compounds": jobs.top_discussed_compounds,
    "expand_curie": jobs.expand_curie,
    "file_prefixes": jobs.file_prefixes,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, which, name, request):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect())
    assert got == want

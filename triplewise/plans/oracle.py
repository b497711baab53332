"""Reference SQL (DuckDB dialect) of the jobs whose result SQL states plainly.

Each statement lives beside the code it describes; this module only gathers
them by job name.  The raw tables are expected as views under their names.
"""

from triplewise.sources.catalog import LATEST_RELEASE_SQL, LIST_KEY_SHARD_FILES_SQL, RELEASE_CATALOG_SQL
from triplewise.sources.manifest import EXPAND_CURIE_SQL
from triplewise.sources.ntriples import QUARANTINE_LINK_LINES_SQL, TOP_DISCUSSED_COMPOUNDS_SQL
from triplewise.sources.turtle import FILE_PREFIXES_SQL

ORACLE_SQL: dict[str, str] = {
    "release_catalog": RELEASE_CATALOG_SQL,
    "latest_release": LATEST_RELEASE_SQL,
    "list_release_files": LIST_KEY_SHARD_FILES_SQL,
    "quarantine_link_lines": QUARANTINE_LINK_LINES_SQL,
    "top_discussed_compounds": TOP_DISCUSSED_COMPOUNDS_SQL,
    "expand_curie": EXPAND_CURIE_SQL,
    "file_prefixes": FILE_PREFIXES_SQL,
}

"""Read-only SQL access for analysts, through temporary views of the tables and marts.

Statements cannot modify data or the catalog. This is not access control: a query can read
anything the session's credentials allow.
"""

import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from rucklens.functions.teams import TEAM_NAMES
from rucklens.functions.zones import PITCH, Pitch
from rucklens.operators import marts

# Matches the nodes of an analysed plan that execute external code from within a query.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class StatementRefused(ValueError):
    """Raised when the SQL text is not a single read-only query."""


def register_views(
    tables: Mapping[str, DataFrame],
    team_names: Mapping[int, str] = TEAM_NAMES,
    pitch: Pitch = PITCH,
) -> dict[str, str]:
    """Register temp views for ``tables`` and for both marts over ``match_events`` and ``players``.

    Returns a mapping from each registered name to its kind, ``table`` or ``view``.
    """
    events = tables["match_events"]
    players = tables["players"]
    views = {
        "v_player_match_metrics": marts.player_match_metrics(
            events, players, team_names
        ),
        "v_player_zone_activity": marts.player_zone_activity(
            events, players, team_names, pitch
        ),
    }
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)
    return dict.fromkeys(tables, "table") | dict.fromkeys(views, "view")


def run_read_only_query(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run ``sql_text``, rejecting anything other than a single read-only query.

    The SQL is always wrapped in a subquery. Spark's grammar allows only a query there, so
    DML, DDL and SET statements fail to parse before they can take effect.
    """
    query = sql_text.strip().rstrip(";")
    statement = f"SELECT * FROM (\n{query}\n)"
    try:
        result = spark.sql(statement)
    except ParseException as error:
        raise StatementRefused(
            f"only one read-only query is accepted: {error}"
        ) from error
    # Inspect the plan as JSON because EXPLAIN truncates long column lists.
    if _EXTERNAL_CODE_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise StatementRefused("a query may not run scripts or call Java methods")
    return result

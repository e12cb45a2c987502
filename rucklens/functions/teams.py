"""Display names of clubs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known club names, and the fallback label prefix for unmapped ids.
TEAM_NAMES = {1: "Стрела", 2: "Ак Барс"}
UNNAMED_TEAM_PREFIX = "Команда "


def team_name(team_id: Column, names: Mapping[int, str] = TEAM_NAMES) -> Column:
    """Look up the club's name in ``names``, falling back to a label built from its id."""
    name_cases = [F.when(team_id == known_id, name) for known_id, name in names.items()]
    return F.coalesce(
        *name_cases, F.concat(F.lit(UNNAMED_TEAM_PREFIX), team_id.cast("string"))
    )

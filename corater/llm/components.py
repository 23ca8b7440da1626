"""Connected components whose steps are kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corater.llm.common import stored
from corater.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``): ``node`` and ``label``."""
    return components.connected_components(edges, keep=lambda step: stored(step, "components"))

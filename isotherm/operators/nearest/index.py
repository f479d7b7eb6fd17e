"""Select a nearest-neighbour search strategy based on the measured size of the site table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.nearest.broadcast import BroadcastSites
from isotherm.operators.nearest.search import Metric, NearestNeighbourSearch
from isotherm.operators.nearest.tree import SiteTree
from isotherm.sources.scratch import materialize

# Sites are measured as serialised JSON, which overestimates the broadcast size.
BROADCAST_BYTES_CONFIG_KEY = "spark.isotherm.nearest.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class SiteIndex:
    """A spatial index of sites for repeated searches, such as one per streaming micro-batch.

    Sites within the size limit set by ``BROADCAST_BYTES_CONFIG_KEY`` are broadcast and searched
    without a shuffle. Larger tables stay distributed and are searched with joins. Both strategies
    return the same results.

    ``coordinates`` names the columns of ``sites_df`` passed to the metric, in degrees. Sites with
    a null coordinate never match. Equidistant sites are ordered by the ``ties`` columns.
    """

    def __init__(
        self,
        sites_df: DataFrame,
        coordinates: Sequence[str],
        metric: Metric,
        ties: Sequence[str],
        neighbours: int = 1,
    ):
        search = NearestNeighbourSearch(coordinates, metric, ties, neighbours)
        valid_sites_df = materialize(sites_df.dropna(subset=list(coordinates)))
        size_bytes = valid_sites_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        max_bytes = int(
            sites_df.sparkSession.conf.get(
                BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        can_broadcast = size_bytes is not None and size_bytes <= max_bytes
        self._sites = (BroadcastSites if can_broadcast else SiteTree)(
            valid_sites_df, search
        )

    def attach(self, df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
        """Join rows to their nearest sites, adding a ``site`` struct, ``distance``, ``site_rank``.

        A row with a null coordinate or no matching site is returned once, with nulls. When the
        sites are not broadcast, ``df`` is scanned twice, once for its coordinates only.
        """
        return self._sites.attach(df, coordinates)

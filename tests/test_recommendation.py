"""Recommendation hits against plain SQL, and groups of linked videos against a walk over the links."""

import os

import pytest

from corater.operators import components


def test_linked_groups(spark):
    """A long chain, a star, a repeated and reversed link, and a link of a video to itself."""
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 240)] + [(3, 5), (5, 3), (3, 5), (9, 9)]
    group = {video: video for link in links if link[0] != link[1] for video in link}
    for a, b in links:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {video: low if g == high else g for video, g in group.items()}
    sizes = list(group.values())
    found = components.linked_groups(spark.createDataFrame(links, "video_a long, video_b long"))
    assert sorted(map(tuple, found.collect())) == sorted((v, g, sizes.count(g)) for v, g in group.items())
    assert components.linked_groups(spark.createDataFrame([], "video_a long, video_b long")).count() == 0

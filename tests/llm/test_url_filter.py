"""The URL filter on the given pages: rules hold, and telling hosts outside the rules are blocked."""

import os

from tenderflow.llm.queries import url_filter

BAD_NAMES = ["adult-x", "spam-farm", "cheap-pills", "ads-track", "casino-win", "free-bets"]


def test_hosts_without_a_rule(spark, data_root):
    found = url_filter(spark, os.path.join(data_root, "sf0.1")).toPandas()
    free = found[found.rule.isna()]
    bad = free.host.str.contains("|".join(BAD_NAMES))
    assert bad.any() and ((free.verdict == "block") == bad).mean() > 0.97
    assert (found[found.rule == "com/"].verdict == "allow").all()

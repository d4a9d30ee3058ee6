import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidtrail.llm import urls
from bidtrail.llm.queries import GENERAL_RULES, SITE_RULES

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
GLOB_STRATEGY = st.lists(
    st.sampled_from(["a", "é", "/", "?", "*", "**", "\\*", "ab" * 35]), max_size=6
)
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "é", "/", "*", "😀", "\n", "ab" * 35]), max_size=6
)


@given(
    st.lists(GLOB_STRATEGY.map("".join), max_size=12),
    st.lists(TEXT_STRATEGY.map("".join), max_size=12),
)
def test_glob_automaton_matches_reference_regexes(globs, texts):
    tokens = [re.findall(r"\\.|\*\*|.", glob) for glob in globs]
    patterns = [
        "".join(GLOB_TO_REGEX.get(t, re.escape(t[-1])) for t in glob) for glob in tokens
    ]
    expected = [
        next(
            (n for n, p in enumerate(patterns) if re.fullmatch(p, text, re.DOTALL)),
            len(globs),
        )
        for text in texts
    ]
    assert list(urls.GlobAutomaton(globs).first_matches(texts)) == expected


def test_longest_site_rule_takes_precedence_with_general_rules_as_fallback(spark):
    long_path = "/fr/" + "x" * 20_000
    # These URLs are synthetic.
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://x.net/a.com/de/", "x.net", "/a.com/de/", None, "allow"),
        ("x://É.com:80/de/://y", "É.com:80", "/de/://y", None, "allow"),
        ("http://casino.com/en/", "casino.com", "/en/", "gambling", "block"),
        ("http://casino.com" + long_path, "casino.com", long_path, "com/fr/", "allow"),
        *[("://com/de/\n", "com", "/de/\n", "com/de/", "block")] * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/")],
    ]
    pages_df = spark.createDataFrame(
        [(case[0], 1) for case in cases], "url string, host int"
    )
    actual = urls.apply_url_rules(pages_df, [*SITE_RULES, *GENERAL_RULES]).collect()
    assert list(map(tuple, actual)) == cases
    assert {
        row.verdict for row in urls.apply_url_rules(pages_df, [], "block").collect()
    } == {"block"}


def test_block_rule_wins_ties_and_path_requires_leading_slash():
    tied_rules = urls.build_site_rules(
        [("allow", "a.org", "/"), ("block", "org", "/ab")]
    )
    assert [rule.verdict for rule in tied_rules] == ["block", "allow"]
    with pytest.raises(ValueError):
        urls.build_site_rules([("block", "org", "")])

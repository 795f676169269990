import re

from pyspark.sql.functions import col

from listenlake.llm.queries import URL_RULES
from listenlake.llm.url_filter import (
    TreeSettings,
    filter_urls,
    parse_host_and_path,
    longest_matching_rule,
)
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import sorted_rows

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_parses_urls_and_selects_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/A?b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "://net/fr/x://y": ("net", "/fr/x://y", "net/fr/"),
        "x://Ä.test/a\nb#c": ("Ä.test", "/a\nb", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    host, path = parse_host_and_path(col("url"))
    urls = create_dataframe(spark, [(url,) for url in expected], "url string")
    parsed = urls.select(
        "url", host, path, longest_matching_rule(host, path, URL_RULES)["rule"]
    )
    assert {url: tuple(parts) for url, *parts in sorted_rows(parsed)} == expected


def test_templates_generalise_merge_and_classify_unlabelled_siblings(spark, capsys):
    names = [
        "".join(letters) for letters in zip("ghijklmnop", "qrstuvwxyz", strict=True)
    ]
    labelled = [(f"//a.test/tag/{name}/feed", True) for name in names]
    labelled += [(f"//a.test/news/{n}", n == 0) for n in range(20)]
    # Neither branch has enough labels to be blocked on its own, and only one has labels under "print".
    labelled += [(f"//b.test/de/{n}/print", True) for n in range(5)]
    labelled += [(f"//b.test/fr/{n}/print", True) for n in range(5)]
    labelled += [(f"//b.test/es/{n}", True) for n in range(5)]
    labelled += [("//c.test/once", True)]
    expected = {
        "//a.test/tag/unseen/feed": ("/tag/*/feed", "block"),
        "//a.test/tag/unseen/about": ("/tag/*/about", "allow"),
        "//a.test/news/777": ("/news/*", "allow"),
        "//b.test/es/9/print": ("/fr/*/print", "block"),
        "//c.test/once": ("/once", "allow"),
        "//c.test/tag/unseen/feed": ("/tag/unseen/feed", "allow"),
        "//c.test" + "/x" * 20_000: ("/x" * 20_000, "allow"),
    }
    rows = [(None, f"http:{url}", is_spam) for url, is_spam in labelled]
    rows += [(page_id, f"http:{url}", None) for page_id, url in enumerate(expected)]
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA),
        "host",
        "shape",
        "label",
        "template",
    )
    result_df = filter_urls(pages, bad=col("spam"), settings=TreeSettings(levels=3))
    verdicts = sorted_rows(result_df.select("page_id", "template", "verdict"))
    assert [row[1:] for row in verdicts[len(labelled) :]] == list(expected.values())
    result_df.explain()
    assert not re.search("Python|MapInArrow|SinglePartition", capsys.readouterr().out)


def test_applies_matching_rules_and_allows_null_or_empty_urls(spark):
    urls = ["http://x.net/es/1", "http://x.net/es/1", "http://x.net/de/1", None, ""]
    pages = create_dataframe(spark, [(1, url, None) for url in urls], PAGES_SCHEMA)
    result_df = filter_urls(pages, URL_RULES, settings=TreeSettings(levels=1))
    assert sorted_rows(result_df.select("host", "path", "rule", "verdict")) == [
        *2 * [("", "", None, "allow")],
        ("x.net", "/de/1", None, "allow"),
        *2 * [("x.net", "/es/1", "net/es/", "block")],
    ]
    assert filter_urls(pages.limit(0)).isEmpty()

"""URL filtering with explicit allow/block rules and path templates learnt from labelled pages.

The paths of each host form a prefix tree, which is collapsed level by level. Numbers and long hex
ids become placeholders, and sibling branches merge into a wildcard unless their bad-page rates
differ significantly. Subtrees of merged branches merge too, which pools the counts of similar site
sections. All steps are DataFrame operations on counts, so no task has to hold an entire host.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from crivo.llm.corpus import WORD, evaluate_once, symbol_ratio
from crivo.operators.salting import salted_join
from crivo.operators.tables import union_by_name
from crivo.scratch import Workspace

ALLOW, BLOCK = "allow", "block"
WILDCARD = "{*}"

# Keywords that indicate gambling, pharmacy or pornography spam.
SPAM_WORDS = ("bets", "casino", "jackpot", "poker", "pills", "viagra", "porn", "xxx")

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_MAX_SYMBOL_RATIO = 0.02
_MAX_LOUD_SHARE = 0.3
_COUNT_COLUMNS = ("labelled", "bad")
_BRANCH_KEYS = ["template", "level", "segment"]


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates.

    A branch keeps its literal segment if it has at least ``min_labelled`` labelled pages and
    differs from its siblings by at least ``min_z`` standard errors. A template's bad-page rate is
    smoothed towards its host's rate with ``prior_pages`` as the pseudo-count, and the host's rate
    likewise towards the global rate. Templates at or above ``block_purity`` are blocked.
    """

    min_labelled: int = 5
    min_z: float = 3.0
    prior_pages: float = 4.0
    block_purity: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def looks_like_spam(html: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak spam label based on a page's full visible text, or null if ``html`` is null.

    A page is flagged if it has a high symbol ratio, a high ratio of uppercase letters and digits,
    low lexical diversity, or any of the given ``words``.
    """
    keyword_pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"

    def is_repetitive(tokens: Column) -> Column:
        # In natural text, vocabulary size grows at least as the square root of length (Heaps' law).
        return size(array_distinct(tokens)) < sqrt(size(tokens))

    def is_spam(text: Column) -> Column:
        bytes_without_caps_or_digits = octet_length(
            regexp_replace(text, "[0-9A-Z]+", "")
        )
        return (
            (symbol_ratio(text) > _MAX_SYMBOL_RATIO)
            | (
                bytes_without_caps_or_digits
                < (1 - _MAX_LOUD_SHARE) * octet_length(text)
            )
            | evaluate_once(regexp_extract_all(text, lit(WORD), 0), is_repetitive)
            | (text.rlike(keyword_pattern) if words else lit(False))
        )

    return when(
        html.isNotNull(), evaluate_once(regexp_replace(html, _MARKUP, " "), is_spam)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` for each row.

    ``is_bad`` is the page label; pages with a null label are classified but not learnt from. The
    longest matching rule applies, with ties broken by list order. If no rule matches, the verdict
    is based on ``purity``, the smoothed bad-page rate of the URL's template.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and rows with a
    null id are all counted and classified. Other columns are ignored. If there are no labels, only
    explicit rules can block a URL. Empty input produces empty output.
    """
    url = col("url")
    url_columns = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        is_bad.alias("is_bad"),
    )
    with Workspace() as workspace:
        urls = workspace.stage(
            pages.select("page_id", *url_columns).withColumn(
                "route", _normalize_path("path")
            )
        )
        routes = urls.groupBy("host", "route").agg(
            count("*").alias("pages"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        routes = _with_templates(workspace, routes, settings)
        scored_routes = workspace.stage(
            _with_purity(workspace, routes, settings.prior_pages)
        )

        matched_rule = _longest_matching_rule(rules)
        learnt_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
            ALLOW
        )
        final_verdict = coalesce(matched_rule["verdict"], learnt_verdict)
        verdict_columns = matched_rule["name"].alias("rule"), final_verdict.alias(
            "verdict"
        )
        joined = salted_join(urls, scored_routes, ["host", "route"], "page_id")
        return workspace.keep(
            joined.select(
                "page_id", "host", "path", *verdict_columns, "template", "purity"
            )
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path(path: str) -> Column:
    """Strip leading and trailing slashes, and replace ids and numbers with placeholders."""
    without_ids = regexp_replace(btrim(path, lit("/")), "[0-9a-fA-F-]{16,}", "{id}")
    return regexp_replace(without_ids, "[0-9]+", "{n}")


def _aggregate_counts(
    table: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    sums = [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]
    return table.groupBy(*keys).agg(count("*").alias("n_rows"), *sums)


def _with_templates(
    workspace: Workspace, routes: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Build each route's ``template`` from its host, appending a segment or wildcard per level.

    All routes under a template stay in one group until a branch splits off. Each pass therefore
    evaluates all remaining levels at once and keeps the results up to and including the first
    fork. The number of passes depends on how deeply forks are nested, not on path depth.
    """
    segments = coalesce(split(nullif("route", lit("")), "/+"), array())
    route_key = unhex(md5(concat_ws("/", "host", "route")))
    initial = routes.withColumns(
        {"template": col("host"), "rest": segments, "route_key": route_key}
    )
    passes = [workspace.stage(initial)]
    while not (pending := passes[-1].where(size("rest") > 0)).isEmpty():
        levels = posexplode("rest").alias("level", "segment")
        exploded = pending.select("route_key", "template", *_COUNT_COLUMNS, levels)
        branches = workspace.stage(_aggregate_counts(exploded, _BRANCH_KEYS))
        evaluated = workspace.stage(_evaluate_branches(workspace, branches, settings))
        level_results = sort_array(
            collect_list(struct("level", "name", "forks"))
        ).alias("found")
        route_results = (
            salted_join(exploded, evaluated, _BRANCH_KEYS, "route_key")
            .groupBy("route_key")
            .agg(level_results)
        )

        first_fork = nullif(array_position("found.forks", True), lit(0))
        n_resolved = coalesce(first_fork, size("rest")).cast("int")
        updates = {
            "template": concat_ws(
                "/", "template", F.slice("found.name", 1, n_resolved)
            ),
            "rest": F.slice("rest", n_resolved + 1, size("rest")),
        }
        passes.append(
            workspace.stage(
                pending.join(route_results, "route_key")
                .withColumns(updates)
                .drop("found")
            )
        )
        workspace.release(branches, evaluated)
    return (
        union_by_name(*passes)
        .where(size("rest") == 0)
        .select(*routes.columns, "template")
    )


def _evaluate_branches(
    workspace: Workspace, branches: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each branch's ``name`` in the template and whether its level ``forks``.

    A branch keeps its literal segment if it has no siblings, or if a two-proportion z-test shows
    that it differs from them. Otherwise it becomes a wildcard.
    """
    level_keys = _BRANCH_KEYS[:-1]
    level_totals = _aggregate_counts(branches, level_keys, "all_")
    stats = salted_join(
        branches.withColumnRenamed("n_rows", "routes"),
        level_totals,
        level_keys,
        "segment",
    )
    n_branch = col("labelled")
    n_total = col("all_labelled")
    pooled_rate = try_divide("all_bad", n_total)
    variance = (
        n_branch * pooled_rate * (1 - pooled_rate) * (1 - try_divide(n_branch, n_total))
    )
    z_score = try_divide(F.abs(col("bad") - n_branch * pooled_rate), sqrt(variance))
    is_significant = (n_branch >= settings.min_labelled) & (z_score >= settings.min_z)
    stats = workspace.stage(stats.withColumn("apart", is_significant))

    forks = stats.groupBy(*level_keys, "n_rows").agg(F.max("apart").alias("forks"))
    name = when((col("n_rows") == 1) | col("apart"), col("segment")).otherwise(WILDCARD)
    joined = salted_join(stats.drop("n_rows"), forks, level_keys, "segment")
    return joined.select(
        *_BRANCH_KEYS, name.alias("name"), "forks", col("routes").alias("n_rows")
    )


def _with_purity(
    workspace: Workspace, routes: DataFrame, prior_pages: float
) -> DataFrame:
    """Return each route with its ``template``, its ``purity`` and its page count as ``n_rows``."""

    def smoothed_rate(prefix: str, prior: float | Column) -> Column:
        denominator = col(f"{prefix}labelled") + prior_pages
        return try_divide(col(f"{prefix}bad") + prior_pages * prior, denominator)

    templates = workspace.stage(_aggregate_counts(routes, ["host", "template"]))
    global_rate = (
        templates.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    hosts = _aggregate_counts(templates, ["host"], "host_")
    stats = salted_join(
        templates.withColumnRenamed("n_rows", "routes"), hosts, ["host"], "template"
    )
    purity = smoothed_rate("", smoothed_rate("host_", global_rate)).alias("purity")
    scored_routes = salted_join(
        routes, stats.select("template", purity), ["template"], "route", sizes=templates
    )
    return scored_routes.select(
        "host", "route", "template", "purity", col("pages").alias("n_rows")
    )

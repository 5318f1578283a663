"""Index membership: US members from the member table page, KR members from
listing pages with a cached fallback list and names from profile pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.columns import collapse_space, pad_code, ustrip, vendor_symbol
from finpanel.operators.pages import bodies, latest_of_kind, require_no_failure
from finpanel.session import materialize
from finpanel.sources.html import html_links, html_tables, html_titles

KR_MIN_SCRAPED = 180


class EmptyUniverse(RuntimeError):
    """A refresh was asked to run with no members."""


class UnreadablePage(RuntimeError):
    """A page the job depends on cannot be parsed."""


def require_readable(parsed: DataFrame, what: str) -> DataFrame:
    """``parsed``, computed once; raises when any page has an error."""
    parsed = materialize(parsed)
    bad = parsed.filter(F.col("error").isNotNull()).select("error").first()
    if bad:
        raise UnreadablePage(f"{what}: {bad['error']}")
    return parsed


def member_pages(raw_pages: DataFrame) -> DataFrame:
    """Tables of every latest member_table page. Fails if any of those fetches failed or cannot be read."""
    latest = latest_of_kind(raw_pages, ["member_table"])
    require_no_failure(latest, "member_table")
    return require_readable(html_tables(bodies(raw_pages, latest, "member_table").select("page_no", "body")), "member_table")


def us_members(raw_pages: DataFrame) -> DataFrame:
    """Vendor symbols from the 'Symbol' column of the first table of every latest member_table page."""
    return materialize(member_cells(member_pages(raw_pages), "Symbol").select(vendor_symbol("Symbol").alias("ticker"))
                       .filter(F.col("ticker") != "").distinct())


def us_sectors(raw_pages: DataFrame) -> DataFrame:
    """Each US member's symbol (``member``) and ``sector``, from its first row in the member tables; '' if it has none."""
    rows = member_cells(member_pages(raw_pages), "Symbol", "Sector")
    sector = F.coalesce(collapse_space("Sector"), F.lit(""))
    return (rows.select(vendor_symbol("Symbol").alias("member"), F.struct("page_no", "row_no", sector.alias("sector")).alias("first"))
            .filter(F.col("member") != "").groupBy("member").agg(F.min("first").alias("first")).select("member", "first.sector"))


def member_cells(pages: DataFrame, *headings: str) -> DataFrame:
    """The body rows of each page's first table: ``page_no``, ``row_no`` and the cell under each of
    ``headings``. A heading that a table has twice gives a row for each; one that it lacks is NULL
    unless it is the first, without which a table has no rows."""
    first = pages.select("page_no", F.explode(F.filter("tables", lambda t: t["table_no"] == 0)).alias("t"))
    out = first.select("page_no", "t.header", F.posexplode("t.body").alias("row_no", "row"))
    for k, heading in enumerate(headings):
        under = F.array_distinct(F.flatten(F.transform("header", lambda row: F.filter(
            F.transform(row, lambda text, c: F.when(collapse_space(text) == heading, c)), lambda c: c.isNotNull()))))
        out = out.withColumn("_at", F.explode_outer(under) if k else F.explode(under)).withColumn(heading, F.get("row", F.col("_at")))
    return out.select("page_no", "row_no", *headings)


def listing_links(raw_pages: DataFrame) -> DataFrame:
    """Member links (an <a> inside a td of class ctg) of latest listing pages,
    with page_no. Fails if any latest listing fetch failed or cannot be read."""
    latest = latest_of_kind(raw_pages, ["member_links"])
    require_no_failure(latest, "member_links")
    pages = require_readable(html_links(bodies(raw_pages, latest, "member_links").select("page_no", "body")), "member_links")
    return pages.select("page_no", F.inline("links")).filter(F.col("in_ctg")).drop("in_ctg")


def listing_pages_used(raw_pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Listing pages before the first page with no member link.

    links counts member links, coded those whose href has 'code=' and six
    digits. A page with a NULL body counts as having none.
    """
    latest = latest_of_kind(raw_pages, ["member_links"])
    if links is None:
        links = listing_links(raw_pages)
    coded = F.col("href").rlike(r"code=\d{6}")
    per_page = (links.groupBy("page_no")
                .agg(F.count(F.lit(1)).alias("links"), F.count_if(coded).alias("coded")))
    pages = (latest.select("page_no").distinct()
             .join(per_page, "page_no", "left")
             .select("page_no",
                     F.coalesce("links", F.lit(0).cast("bigint")).alias("links"),
                     F.coalesce("coded", F.lit(0).cast("bigint")).alias("coded")))
    # The first page without member links: one scalar to the Spark driver.
    end = pages.filter(F.col("links") == 0).agg(F.min("page_no")).first()[0]
    if end is not None:
        pages = pages.filter(F.col("page_no") < F.lit(end))
    return pages


def kr_listing_members(raw_pages: DataFrame) -> DataFrame:
    """Codes and names from kept listing pages; the first occurrence (page,
    then position) supplies the name."""
    all_links = listing_links(raw_pages)
    kept = listing_pages_used(raw_pages, all_links).select("page_no")
    links = all_links.join(kept, "page_no", "left_semi")
    code = F.regexp_extract("href", r"code=(\d{6})", 1)
    name = F.replace(ustrip("text"), F.lit(" "), F.lit(""))
    first = F.col("page_no").cast("bigint") * F.lit(1 << 32) + F.col("link_no")
    return (links.select(code.alias("ticker"), name.alias("name"), first.alias("pos"))
            .filter(F.col("ticker") != "")
            .groupBy("ticker").agg(F.min_by("name", "pos").alias("name")))


def code_cache_members(code_cache: DataFrame) -> DataFrame:
    """Cached codes padded to six characters, without repeats."""
    return code_cache.select(pad_code("code").alias("ticker")).distinct()


def profile_names(raw_pages: DataFrame) -> DataFrame:
    """Names from the title of each code's latest profile page that did not fail:
    the part before the first ':' (or the whole title), stripped."""
    latest = latest_of_kind(raw_pages, ["profile"])
    title = ustrip("title")
    name = F.when(title.contains(":"), ustrip(F.substring_index(title, ":", 1))).otherwise(title)
    return html_titles(bodies(raw_pages, latest, "profile")).select("ticker", name.alias("name"))


def _blank(c) -> F.Column:
    return c.isNull() | (ustrip(c) == "")


def choose_members(scraped: DataFrame, cache: DataFrame, names: DataFrame,
                   min_scraped: int = KR_MIN_SCRAPED) -> tuple[DataFrame, str, int]:
    """Scraped members, or the cached codes when fewer than ``min_scraped``
    were scraped and the cache is not empty; blank names filled from
    profile names. Returns the members, 'cache' or 'listing', and the number
    of scraped codes.

    The decision rests on two counts, the only values brought to the Spark driver.
    """
    scraped = materialize(scraped)
    n_scraped = scraped.count()
    use_cache = n_scraped < min_scraped and not cache.isEmpty()
    if use_cache:
        members = cache.join(scraped, "ticker", "left").select("ticker", "name")
    else:
        members = scraped.select("ticker", "name")
    p = names.select("ticker", F.col("name").alias("pname"))
    filled = (members.join(p, "ticker", "left")
              .select("ticker",
                      F.when(_blank(F.col("name")) & F.col("pname").isNotNull(), F.col("pname"))
                      .otherwise(F.col("name")).alias("name")))
    return materialize(filled), ("cache" if use_cache else "listing"), n_scraped


def kr_members(raw_pages: DataFrame, code_cache: DataFrame,
               min_scraped: int = KR_MIN_SCRAPED) -> DataFrame:
    members, _, _ = choose_members(kr_listing_members(raw_pages), code_cache_members(code_cache),
                                profile_names(raw_pages), min_scraped)
    return members


def member_source(raw_pages: DataFrame, code_cache: DataFrame,
                  min_scraped: int = KR_MIN_SCRAPED) -> DataFrame:
    """How each market's member list was obtained."""
    us = us_members(raw_pages)
    scraped = kr_listing_members(raw_pages)
    kr, source, n_scraped = choose_members(scraped, code_cache_members(code_cache),
                                           profile_names(raw_pages), min_scraped)
    us_row = us.agg(F.lit("US").alias("market"), F.count(F.lit(1)).alias("scraped"),
                    F.lit("page").alias("source"), F.count(F.lit(1)).alias("members"),
                    F.lit(0).cast("bigint").alias("blank_names"))
    kr_row = kr.agg(F.lit("KR").alias("market"),
                    F.lit(n_scraped).cast("bigint").alias("scraped"),
                    F.lit(source).alias("source"),
                    F.count(F.lit(1)).alias("members"),
                    F.count_if(_blank(F.col("name"))).alias("blank_names"))
    return us_row.unionByName(kr_row)


def require_members(members: DataFrame, market: str) -> None:
    if members.isEmpty():
        raise EmptyUniverse(f"{market}: the member list is empty; refusing to refresh")

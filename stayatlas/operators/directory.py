"""Site directory traversal from root pages to hotels and reviews, using one join per level."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.text import normalize_country
from stayatlas.operators.extraction import extract_pages
from stayatlas.operators.joins import with_join_hint, skew_join
from stayatlas.schemas import (
    CITIES,
    COUNTRIES,
    FETCH_FAILED,
    HOTELS,
    OK,
    REVIEWS,
    STAGES,
    WORLD,
)
from stayatlas.site_profile import DEFAULT_SITE, SiteProfile
from stayatlas.sources.scratch import materialize, materialize_columns


def chunk_of(country_pos: Column, site: SiteProfile) -> Column:
    """Assign consecutive countries on a root page to chunks, which are saved independently."""
    return F.floor(country_pos / site.countries_per_chunk).cast("int")


class Directory:
    """Crawl frontiers and hotel records derived from a fetch log.

    Duplicate links are preserved at every level and fan out through the joins. A missing or empty
    directory page drops only its own subtree.
    """

    def __init__(
        self, pages: DataFrame, site: SiteProfile, chunks: Sequence[int] | None = None
    ) -> None:
        self.pages = pages
        self.site = site
        self._chunks = chunks

    @classmethod
    def read(
        cls,
        fetches: DataFrame,
        site: SiteProfile = DEFAULT_SITE,
        down_to: str = REVIEWS,
    ) -> "Directory":
        """Extract pages for all stages through ``down_to`` in a single scan of the fetch log."""
        pages = extract_pages(fetches, STAGES[: STAGES.index(down_to) + 1], site)
        return cls(
            pages if down_to == WORLD else materialize_columns(pages, "stage"), site
        )

    @classmethod
    def read_chunks(
        cls, fetches: DataFrame, chunks: Sequence[int], site: SiteProfile = DEFAULT_SITE
    ) -> "Directory":
        """Read the given chunks, parsing only the hotel and review pages reachable from them."""

        def extract_stage(stage: str, urls: DataFrame) -> DataFrame:
            stage_df = fetches.where(F.col("stage") == stage)
            matched = skew_join(
                stage_df,
                with_join_hint(urls.toDF("url").distinct()),
                "url",
                "left_semi",
            )
            return materialize(extract_pages(matched, [stage], site))

        directory = cls.read(fetches, site, down_to=CITIES).only(chunks)
        hotels = extract_stage(HOTELS, directory.hotel_links.select("fetch_url"))
        reviews = extract_stage(REVIEWS, hotels.select("details.values.reviews_url"))
        child_pages = hotels.unionByName(reviews, allowMissingColumns=True)
        return cls(
            directory.pages.unionByName(child_pages, allowMissingColumns=True),
            site,
            chunks,
        )

    @classmethod
    def outline(
        cls, fetches: DataFrame, site: SiteProfile = DEFAULT_SITE
    ) -> "Directory":
        """Read the links and record which hotel pages exist, without parsing their HTML.

        Do not use `records` on the result.
        """
        has_hotel_html = (F.col("stage") == HOTELS) & F.col("html").isNotNull()
        stripped = fetches.withColumn(
            "html", F.when(has_hotel_html, "").otherwise(F.col("html"))
        )
        return cls.read(stripped, site, down_to=HOTELS)

    def only(self, chunks: Sequence[int]) -> "Directory":
        """Return a directory restricted to the countries in the given chunks."""
        return Directory(self.pages, self.site, chunks)

    def with_stored_links(self) -> "Directory":
        """Return a copy with city and hotel links materialized, so their joins run only once."""
        directory = Directory(self.pages, self.site, self._chunks)
        directory.cities = materialize(directory.cities)
        directory.hotel_links = materialize(directory.hotel_links)
        return directory

    def pages_of(self, stage: str) -> DataFrame:
        return self.pages.where(F.col("stage") == stage)

    @cached_property
    def countries(self) -> DataFrame:
        """One row per country link: root_url, country_pos, chunk, country, url."""
        links = self.pages_of(WORLD).select(
            F.col("url").alias("root_url"),
            F.posexplode("links").alias("country_pos", "link"),
        )
        countries = links.select(
            "root_url",
            "country_pos",
            chunk_of(F.col("country_pos"), self.site).alias("chunk"),
            normalize_country("link.label").alias("country"),
            self.site.absolute_url(F.col("link.href")).alias("url"),
        )
        if self._chunks is None:
            return countries
        return countries.where(F.col("chunk").isin(list(self._chunks)))

    @cached_property
    def cities(self) -> DataFrame:
        """One row per city link: chunk, country, country_url, city, url."""
        parent_cols = ["chunk", "country", F.col("url").alias("country_url")]
        return self._follow(self.countries, COUNTRIES, parent_cols, label="city")

    @cached_property
    def hotel_links(self) -> DataFrame:
        """One row per hotel link: chunk, country, city, name, url, fetch_url."""
        links = self._follow(
            self.cities, CITIES, ["chunk", "country", "city"], label="name"
        )
        return links.withColumn("fetch_url", self.site.localized_url(F.col("url")))

    @cached_property
    def requests(self) -> DataFrame:
        """The union of the three frontiers, with one row per link: stage, url, chunk."""
        frontiers = (
            self.countries.select(F.lit(COUNTRIES).alias("stage"), "url", "chunk"),
            self.cities.select(F.lit(CITIES), "url", "chunk"),
            self.hotel_links.select(F.lit(HOTELS), "fetch_url", "chunk"),
        )
        return frontiers[0].union(frontiers[1]).union(frontiers[2])

    @cached_property
    def records(self) -> DataFrame:
        """Exactly one typed record per hotel link.

        Missing values are null, and failures are reported in the status columns.
        """
        details = self.pages_of(HOTELS).select(
            F.col("url").alias("fetch_url"), "details.page_status", "details.values.*"
        )
        reviews = self.pages_of(REVIEWS).select(
            F.col("url").alias("reviews_url"), "review.review_status", "review.values.*"
        )
        with_details = skew_join(self.hotel_links, details, "fetch_url", "left")
        with_reviews = skew_join(with_details, reviews, "reviews_url", "left")
        return with_reviews.drop("fetch_url").withColumns(
            {
                "page_status": F.coalesce("page_status", F.lit(FETCH_FAILED)),
                "review_status": F.when(
                    F.col("page_status") == OK,
                    F.coalesce("review_status", F.lit(FETCH_FAILED)),
                ),
            }
        )

    def _follow(
        self,
        frontier: DataFrame,
        stage: str,
        parent_cols: list[Column | str],
        label: str,
    ) -> DataFrame:
        """Join each frontier row to its page and explode that page's links."""
        joined = skew_join(frontier, self.pages_of(stage).select("url", "links"), "url")
        links = joined.select(*parent_cols, F.inline("links"))
        link_cols = {
            label: F.col("label"),
            "url": self.site.absolute_url(F.col("href")),
        }
        return links.withColumns(link_cols).drop("label", "href")

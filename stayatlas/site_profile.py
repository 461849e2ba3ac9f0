"""Site-specific crawl configuration: base URL, CSS selectors and regex patterns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayatlas.schemas import CITIES, COUNTRIES, HOTELS, REVIEWS, WORLD

SITE_PREFIX = "https://stay.example"


@dataclass(frozen=True)
class SiteProfile:
    """Scraping settings for a directory site. Override fields for a redesign or another site."""

    prefix: str = SITE_PREFIX
    countries_per_chunk: int = 9

    # Hotels are listed in one locale and fetched in another, which quotes prices in dollars.
    listed_locale: str = "en-gb"
    fetched_locale: str = "en-us"
    hotel_path: str = "/hotel/"

    # Large pictures are served from this path on any subdomain of this host.
    picture_host: str = ".img.example"
    picture_path: str = "/images/hotel/max1024x768/"

    # CSS selectors for the elements to extract.
    country_link: str = "a.dest-sitemap__country-anchor"
    city_link: str = "[name=cities] + h3 + .general a"
    hotel_link: str = "[name=hotels] + h3 + .general a"
    rating: str = (
        'span.average, span.js--hp-scorecard-scoreval, [itemprop="ratingValue"]'
    )
    address: str = "span.hp_address_subtitle"
    description: str = "div.hotel_description_wrapper_exp"
    reviews_link: str = "a.show_all_reviews_btn"
    review_total: str = "div#review_list_main_score.review_list_score"
    score_breakdown: str = "ul#review_list_score_breakdown"

    # Java regexes applied to a hotel page's raw HTML; (?d) makes \n the only line terminator.
    latitude_pattern: str = r"booking\.env\.b_map_center_latitude = ([-.0-9]+)"
    longitude_pattern: str = r"booking\.env\.b_map_center_longitude = ([-.0-9]+)"
    price_pattern: str = r"(?d)start at U*S*(.+?) .+"

    @property
    def picture_pattern(self) -> str:
        return rf"""https://[a-z0-9.-]+\Q{self.picture_host}{self.picture_path}\E[^\s"'<>]+\.jpg"""

    def selectors(self, stage: str) -> dict[str, str]:
        """Return the named CSS selectors used to parse a stage's pages."""
        return {
            WORLD: {"link": self.country_link},
            COUNTRIES: {"link": self.city_link},
            CITIES: {"link": self.hotel_link},
            HOTELS: {
                "rating": self.rating,
                "address": self.address,
                "description": self.description,
                "reviews_link": self.reviews_link,
            },
            REVIEWS: {"total": self.review_total, "breakdown": self.score_breakdown},
        }[stage]

    def absolute_url(self, href: Column) -> Column:
        """Prepend the site prefix to ``href`` by simple concatenation, without URL resolution."""
        return F.concat(F.lit(self.prefix), href)

    def localized_url(self, url: Column) -> Column:
        """Rewrite a listed hotel's URL to the locale used for fetching."""
        return F.replace(url, F.lit(self.listed_locale), F.lit(self.fetched_locale))


DEFAULT_SITE = SiteProfile()

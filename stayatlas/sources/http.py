"""HTTP requests from inside tasks, with timeouts and bounded retries."""

import time
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

_RETRYABLE_STATUSES = {429, 500, 502, 503, 504}


def web_opener() -> urllib.request.OpenerDirector:
    """An opener for http and https only: urls come from pages, and must not reach local files."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.UnknownHandler,
        urllib.request.HTTPHandler,
        urllib.request.HTTPSHandler,
        urllib.request.HTTPDefaultErrorHandler,
        urllib.request.HTTPRedirectHandler,
        urllib.request.HTTPErrorProcessor,
    ):
        opener.add_handler(handler())
    return opener


@dataclass(frozen=True)
class FetchResult:
    """A response of any status, or the ``error`` because of which none came."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class HttpClient:
    """How to talk to a server. ``headers`` may hold credentials; they never follow a redirect."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    make_opener: Callable[[], urllib.request.OpenerDirector] = web_opener

    def authorized(self, authorization: str | None) -> "HttpClient":
        """This client with an Authorization header, if one is given."""
        extra = {"Authorization": authorization} if authorization else {}
        return replace(self, headers={**self.headers, **extra})

    def connect(self) -> Callable[..., FetchResult]:
        """For use within one task: a function that GETs a url, or POSTs ``body`` to it."""
        opener = self.make_opener()

        def send(
            url: str, body: bytes | None = None, content_type: str | None = None
        ) -> FetchResult:
            for attempt in range(self.attempts):
                # Even a sleep of no length gives up the core, and that adds up over a crawl.
                if backoff := self.backoff_seconds * (2**attempt - 1):
                    time.sleep(backoff)
                try:
                    answer = self._exchange(opener, url, body, content_type)
                except (OSError, HTTPException, ValueError) as error:
                    answer = FetchResult(error=f"{type(error).__name__}: {error}")
                if (
                    answer.status is not None
                    and answer.status not in _RETRYABLE_STATUSES
                ):
                    break
            return answer

        return send

    def _exchange(
        self, opener, url: str, body: bytes | None, content_type: str | None
    ) -> FetchResult:
        request = urllib.request.Request(quote(url, safe="%/:=&?~#+!$,;'@()*[]"), body)
        request.add_header("Accept-Encoding", "identity")
        if content_type:
            request.add_header("Content-Type", content_type)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            response = opener.open(request, timeout=self.timeout_seconds)
        except HTTPError as error_page:
            response = error_page
        with response:
            content = response.read()
            try:
                text = content.decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
            except LookupError:
                text = content.decode("utf-8", "replace")
            return FetchResult(response.status, text)


DEFAULT_CLIENT = HttpClient()

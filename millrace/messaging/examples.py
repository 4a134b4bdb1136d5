"""Example implementations of the extension points: a user-defined function, a fold and a transport."""

from __future__ import annotations

from collections.abc import Iterator

from millrace.operators.user_code import FoldSpec
from millrace.sources.web import Request, Response, Transport


def hashtags(text: str) -> Iterator[tuple[str]]:
    """Extract the hashtags from a text, without the leading ``#``."""
    return (
        (word[1:],) for word in text.split() if word.startswith("#") and len(word) > 1
    )


def apply_order(state: tuple[int, int], action: str | None) -> tuple[int, int]:
    """Apply one order to the state: (shares held, sells rejected for insufficient shares)."""
    shares_held, rejected_sells = state
    if action == "buy":
        return shares_held + 1, rejected_sells
    if action == "sell":
        return (
            (shares_held - 1, rejected_sells)
            if shares_held
            else (shares_held, rejected_sells + 1)
        )
    return state


def join_holdings(earlier: tuple[int, int], later: tuple[int, int]) -> tuple[int, int]:
    """Merge two consecutive partial states, offsetting later rejected sells with earlier shares."""
    covered_sells = min(earlier[0], later[1])
    return earlier[0] + later[0] - covered_sells, earlier[1] + later[1] - covered_sells


HOLDINGS_FOLD = FoldSpec(
    "holding bigint, refused bigint", (0, 0), apply_order, join_holdings
)


class FakeSearchEndpoint(Transport):
    """An offline search endpoint stub that raises a connection error for negative numbers."""

    def send(self, request: Request) -> Response:
        if "?q=-" in request.url:
            raise ConnectionError("the endpoint closed the connection")
        return Response(200)

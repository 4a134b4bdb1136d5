"""Market data: polled and stored price bars, trading signals, orders and backtests."""

"""Daily out-of-stock data mart and related reports for a wholesaler's private-label products."""

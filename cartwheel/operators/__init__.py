"""DataFrame -> DataFrame operators for baskets, listings and subscriptions."""

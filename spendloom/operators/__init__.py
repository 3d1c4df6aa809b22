"""DataFrame-to-DataFrame operators. Accounts and clients are key columns, so one call processes all of them."""

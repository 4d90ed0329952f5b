"""DataFrame -> DataFrame operators over the stock, purchasing and sales tables."""

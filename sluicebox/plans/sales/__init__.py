"""Shop sales: validate orders, enrich them with customers and products, load and report them."""

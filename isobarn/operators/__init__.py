"""DataFrame transformations that are independent of table storage and can be used on their own."""

SELECT unnest(['delivered', 'shipped', 'invoiced', 'processing', 'canceled']) AS status

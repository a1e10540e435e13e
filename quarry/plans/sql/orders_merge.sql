-- The merged table holds each stored order once, as stored.
SELECT DISTINCT * FROM shop_orders

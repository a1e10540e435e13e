SELECT DISTINCT * FROM order_payments WHERE payment_type = 'credit_card' AND payment_value > 1000

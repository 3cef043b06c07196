SELECT purchase_amount AS value FROM purchases WHERE purchase_amount % 2 = 0

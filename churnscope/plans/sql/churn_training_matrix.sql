WITH {valid}
SELECT f.*, l.is_churned FROM features f JOIN labelled l ON l.customer_id = f.customer_id

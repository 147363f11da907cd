WITH {valid}
SELECT t.customer_id, t.tier, r.strategy, r.action, r.offer, r.channel
FROM tiered t JOIN retention_playbook r ON r.tier = t.tier

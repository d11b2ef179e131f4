-- Every account's health.
SELECT account, init_health_ratio, maint_health_ratio, health < 0 AS liquidatable FROM account_risk

-- Visits from a paid medium, rows unchanged and repeats kept.
SELECT * FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')

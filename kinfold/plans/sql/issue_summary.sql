FROM $reconcile_build
SELECT issue_type, count() AS issue_count
GROUP BY ALL

SELECT entry_id, team_id, worker_id, verdict FROM judged_entries

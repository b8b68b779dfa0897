SELECT id, operation, n_changes FROM pending_posts WHERE operation = 'INSERT'

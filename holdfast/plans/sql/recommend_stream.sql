${recommend_action}

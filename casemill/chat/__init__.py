"""Process the API call log of the assistant that drafts replies to complaints."""

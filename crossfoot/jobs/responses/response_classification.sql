{{classified_responses}}

{{suite_log}}

-- uses: returns
SELECT month_start, list_sort(list(1 - breaches / attendances)) FROM returns WHERE attendances > 0 GROUP BY 1

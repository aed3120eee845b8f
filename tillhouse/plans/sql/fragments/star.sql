{{cleaning}},
{{modelling}}
